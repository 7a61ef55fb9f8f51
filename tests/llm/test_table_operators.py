"""Token totals, packing, sharding and nearest vectors against brute force, and the whole pipeline."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditlens.llm import nearest, packing, sharding, tokens


def test_context_totals_match_each_cut(spark):
    rng = random.Random(1)
    lengths = [0, 0, 50_000] + [rng.randrange(12_000) for _ in range(800)]
    histogram = tokens.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n long"), F.col("n"))
    for r in tokens.context_totals(histogram).collect() + tokens.totals_at(histogram, [1, 2048, 99_999]).collect():
        limit = r.context_limit
        assert r.tokens_kept == sum(min(n, limit) for n in lengths) and r.tokens_cut == sum(lengths) - r.tokens_kept
        assert r.documents_longer == sum(n > limit for n in lengths) and r.documents == lengths.count(limit)
        assert r["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert tokens.context_totals(histogram.limit(0)).count() == 0


def test_token_counts_decode_to_the_text(documents):
    texts = ["Hello  world, it's 2024!\n\n", "ñandú 😀", "", None, "<|endoftext|>"]
    got = {r.doc_id: r.n for r in documents(list(enumerate(texts))).select("doc_id", tokens.token_count("text").alias("n")).collect()}
    encoding = tokens.encoding(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    for i, text in enumerate(texts):
        ids = encoding.encode_ordinary(text or "")
        assert got[i] == len(ids) and encoding.decode(ids) == (text or "")


def test_packing_places_every_token_once(spark):
    rng = random.Random(2)
    rows = [(i, int(rng.lognormvariate(6, 1.5))) for i in range(400)] + [(500, 30_000), (501, 0)] + [(7, 40), (None, 9), (8, None)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long").repartition(3)).collect()
    bins = {}
    for r in packed:
        bins.setdefault((r.sequence_id, r.capacity), []).append((r.offset, r.length))
    assert len({name for name, _ in bins}) == len(bins)
    sizes = sorted(packing.CAPACITIES)
    for (_, capacity), pieces in bins.items():
        filled = sum(n for _, n in pieces)
        assert capacity == min(c for c in sizes if c >= filled)
        pieces.sort()
        assert all(a + n <= b for (a, n), (b, _) in zip(pieces, pieces[1:]))
    assert sum(r.length for r in packed) == sum(n or 0 for _, n in rows)
    assert {r.doc_id for r in packed} == {i for i, _ in rows}
    assert sum(r.length for r in packed) > 0.95 * sum(c for _, c in bins)
    assert packing.pack(spark.createDataFrame([], "doc_id string, n_tokens long")).count() == 0


def test_packing_fills_sequences_across_small_partitions(spark):
    docs = spark.range(0, 600, 1, 150).select(F.col("id").alias("doc_id"), (F.col("id") % 7 * 40 + 270).alias("n_tokens"))
    packed = packing.pack(docs)
    room = packed.select("sequence_id", "capacity").distinct().agg(F.sum("capacity")).first()[0]
    assert packed.count() == 600 and packed.agg(F.sum("length")).first()[0] > 0.95 * room


def test_shards_respect_the_limit_and_keep_small_keys_whole(spark, tmp_path):
    rows = spark.range(6000).select(F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 1500).alias("k"), F.when(F.col("id") == 5, 9000).otherwise(100).alias("size"), F.lit("old").alias("shard"))
    got = sharding.assign_shards(rows, "k", F.col("size"), 4000)
    shards = {r.shard: r for r in got.groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    assert sum(r.n for r in shards.values()) == 6000
    assert all(r.size <= 4000 or r.n == 1 for r in shards.values())
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)
    assert got.where("k % 1500 <> 5").groupBy("k").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    assert sharding.assign_shards(rows.limit(0), "k", F.col("size")).count() == 0
    sharding.write_shards(rows, f"{tmp_path}/out", "k", F.col("size"), 100_000)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 6000


@pytest.mark.parametrize("scale", [1, 10**7])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 300)
    monkeypatch.setattr(nearest, "QUERIES_AT_ONCE", 20)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-4, 5, (1500, 6)) * scale
    vectors[500:1000] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist()), (None, [1] * 6), (9999, None)]
    df = spark.createDataFrame(rows, "id long, v array<long>")
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest.largest_products(df, df.where("id % 20 = 0"), 15).collect()}
    want = set()
    for q in range(0, 1500, 20):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:15]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert got == want


def test_vectors_with_missing_or_infinite_components_take_no_part(spark):
    rows = [([0.5, -0.01],), ([None, 1.0],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), (None,)]
    df = spark.createDataFrame(rows, "e array<float>")
    assert [r.v for r in df.select(nearest.whole_components("e").alias("v")).collect()] == [[32, -1], None, None, None, None]


@pytest.mark.parametrize("size", ["sf0.001"])
def test_pipeline_keeps_the_columns_and_packs_what_is_left(spark, data_root, size):
    folder = f"{data_root}/{size}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(apply(spark, docs, folder), "test")
        assert docs.columns == columns and 0 < docs.count() <= left, name
        left = docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left
