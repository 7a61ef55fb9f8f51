"""Draws the documents of a corpus that resemble a target collection, by importance resampling.

Hashed runs of one to three words are counted in the corpus and in the target.  How much more often a
run's bucket occurs in the target is its gain, and a document's weight is the sum of its gains.  Random
noise of the Gumbel kind, fixed by the document's id, is added to the weights; the highest sums are then a
random draw without replacement in which likelier documents come first.  The lowest sum that is still drawn
is found by count jobs over the written scores, so no sort ever covers the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.words import utf8_texts, word_pieces
from creditlens.session import stage

BUCKETS = 10_000
#: Percent of the eligible documents to draw, and the words that make a document eligible.
PERCENT, LEAST_WORDS = 5, 20
SEED = 42
#: Halvings of the cutoff's range that one count job settles at once.
HALVINGS = 8

_RESULTS = ("n_features", "weight", "score", "rank")


def feature_hashes(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text: its words, and the CRC-32 of each run of 1 to 3 words that ends in it.

    The checksum of a run goes on from that of its first words.
    """
    last_one: list[int] = []
    last_two: list[int] = []
    for words in word_pieces(text):
        joined = [b" " + w for w in words]
        one = list(map(crc32, words))
        before = last_one + one
        two = list(map(crc32, joined[len(words) + 1 - len(before) :], before))
        before = last_two + two
        three = list(map(crc32, joined[len(words) + 1 - len(before) :], before))
        last_one, last_two = one[-1:], two[-1:]
        yield len(words), np.array(one + two + three, dtype=np.int64)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of all rows of ``texts`` (one text column) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in utf8_texts(batch.column(0)):
                for _, hashes in feature_hashes(text):
                    total += np.bincount(hashes % BUCKETS, minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    table = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        table[bucket] = n
    return table


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is more frequent in the target, both counts smoothed by one."""
    corpus_size, target_size = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = (float(t + 1) * corpus_size / (float(s + 1) * target_size) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], dtype=np.int64)


def nth_smallest(rows: DataFrame, column: str, n: int) -> tuple[int, int]:
    """The ``n``-th smallest value of a column of long integers, and how many rows lie below it.

    The range that holds the value is halved until one value is left.  One job counts the rows of each
    of 256 parts of the range, which settles eight halvings, so at most eight jobs run.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    for bits in range(64 - HALVINGS, -1, -HALVINGS):
        if low >> bits == high >> bits:
            continue
        parts = rows.where(F.col(column).between(low, high)).groupBy(F.shiftright(column, bits)).count().collect()
        for part, size in sorted(map(tuple, parts)):
            if below + size >= n:
                break
            below += size
        low, high = max(low, part << bits), min(high, (part + 1 << bits) - 1)
    return low, below


def first_rows(rows: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in the order of some long columns, which together tell rows apart."""
    chosen, tied = F.lit(False), F.lit(True)
    for column in order:
        if n <= 0:
            break
        at_cutoff = rows.where(tied)
        value, below = nth_smallest(at_cutoff, column, n)
        chosen = chosen | tied & (F.col(column) < value)
        tied = tied & (F.col(column) == value)
        n -= below
        if rows.where(tied).count() == n:
            chosen, n = chosen | tied, 0
    return rows.withColumn("__drawn", chosen)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` in ``order``: each range partition counts on from those before it."""
    # The generated id holds the partition in its upper bits and the place within it in its lower 33.
    placed = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__place", F.monotonically_increasing_id()), "resampling")
    sizes = sorted(map(tuple, placed.groupBy(F.shiftright("__place", 33)).count().collect()))
    before = np.cumsum([0] + [n for _, n in sizes]).tolist()
    offsets = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "__part long, __before long")
    placed = placed.withColumn("__part", F.shiftright("__place", 33)).join(F.broadcast(offsets), "__part")
    return placed.withColumn("rank", F.col("__before") + F.col("__place").bitwiseAND((1 << 33) - 1) + 1)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    key: str = "doc_id",
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Every row of ``docs`` with its weight and score, and its rank if it is drawn.

    ``target`` has the example texts in a column ``text``.  Of the rows with at least ``least_words``
    words, ``percent`` of a hundred are drawn, rounded down: those with the highest score, ties to the smaller
    ``key``, an integer column.  Columns: those of ``docs`` named in ``keep``, then ``n_features``,
    ``weight``, ``score`` and ``rank``, which is null for rows not drawn; kept columns of these names are
    left out.  Null and empty texts have no features and the weight 0.  Null keys come first among ties;
    rows that are equal in everything are drawn one by one.  An empty target favours no document,
    and an empty table gives an empty result.
    """
    texts = docs.select(F.col(text).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(texts), bucket_counts(target.select(F.col("text").cast("string"))))

    @F.arrow_udf("struct<words: long, features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        table = np.zeros((len(texts), 3), dtype=np.int64)
        for row, content in zip(table, utf8_texts(texts)):
            for words, hashes in feature_hashes(content):
                row += words, len(hashes), gains[hashes % BUCKETS].sum()
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=["words", "features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.ln(-F.ln(uniform)))
    kept = [c for c in keep if c not in _RESULTS]
    scored = docs.select(F.struct(*kept).alias("__doc"), F.col(key).cast("long").alias("__key"), weigh(F.col(text).cast("string")).alias("__found"), noise.alias("__noise"))
    scored = scored.select(
        "__doc",
        F.col("__found.features").alias("n_features"),
        F.col("__found.weight").alias("weight"),
        (F.col("__found.weight") + F.col("__noise")).alias("score"),
        (F.col("__found.words") >= least_words).alias("__eligible"),
        F.coalesce("__key", F.lit(-(1 << 63))).alias("__key"),
        F.monotonically_increasing_id().alias("__row"),
    )
    scored = stage(scored.withColumn("__lowness", -F.col("score")), "resampling")
    eligible = scored.where("__eligible")
    order = ["__lowness", "__key", "__row"]
    marked = first_rows(eligible, order, eligible.count() * percent // 100)
    undrawn = marked.where("not __drawn").unionByName(scored.where("not __eligible"), allowMissingColumns=True)
    everything = undrawn.withColumn("rank", F.lit(None).cast("long")).unionByName(_ranked(marked.where("__drawn"), order), allowMissingColumns=True)
    return everything.select("__doc.*", *_RESULTS)
