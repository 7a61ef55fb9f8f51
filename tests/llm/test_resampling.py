"""Importance resampling against the same draw in plain Python, and its odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest

from creditlens.llm import resampling
from tests.llm.plain_words import plain_words


def _features(text):
    words = plain_words(text)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _plain_draw(docs, targets, percent):
    """``{doc_id: (n_features, weight, score, rank)}`` for texts by id."""
    found = {i: _features(t) for i, t in docs.items()}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in targets for b in _features(x)[1])
    size, wanted = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * wanted)))
    out = {}
    for i, (_, features) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        out[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    eligible = sorted((i for i in out if found[i][0] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(eligible[: len(eligible) * percent // 100]):
        out[i][3] = rank + 1
    return {i: tuple(v) for i, v in out.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    pools = ["sun moon star sky night", "Bank debt LOAN équité bond-fund 2024", "tree leaf root ñandú 木 branch"]
    made = {i: " ".join(rng.choices((pools[i % 3] + " the of and").split(), k=rng.randint(15, 60))) for i in range(400)}
    return made | {900: None, 901: "", 902: "!?", 903: "word", -5: "two words", 10**15: made[1], 2**40: made[1]}


def test_draw_equals_a_plain_one(documents, spark, texts, monkeypatch):
    monkeypatch.setattr("creditlens.llm.words.PIECE_BYTES", 16)  # only here; workers cut at their own size
    targets = ["bank debt and bond fund of the loan", "debt loan 2024", None]
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    out = resampling.resample(documents(texts.items()), target, percent=13).collect()
    assert {r.doc_id: tuple(r)[1:] for r in out} == _plain_draw(texts, targets, 13)
    assert len(out) == len(texts)


def test_pieces_of_a_text_give_the_features_of_the_whole(monkeypatch):
    text = ("a bb  ccc-dddd É1 " * 40).encode()
    whole = sorted(h for _, hashes in resampling.feature_hashes(text) for h in hashes)
    monkeypatch.setattr("creditlens.llm.words.PIECE_BYTES", 1)
    pieces = list(resampling.feature_hashes(text))
    assert len(pieces) > 100 and sorted(h for _, hashes in pieces for h in hashes) == whole


@pytest.mark.parametrize("values", [[5], [3, 3, 3, 1], [-(2**63), 2**63 - 1, 0, -1], list(range(-300, 300, 7))])
def test_nth_smallest(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for n in {1, len(values) // 2 + 1, len(values)}:
        wanted = sorted(values)[n - 1]
        assert resampling.nth_smallest(rows, "v", n) == (wanted, sum(v < wanted for v in values))


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = "one two three four five six seven eight nine ten " * 2
    docs = spark.createDataFrame([(None, text, "old")] * 5 + [(7, text, "old")] * 15, "doc_id long, text string, score string")
    out = resampling.resample(docs, docs.select("text"), percent=50, keep=("doc_id", "text", "score"))
    rows = out.collect()
    assert out.columns == ["doc_id", "text", "n_features", "weight", "score", "rank"]
    assert len(rows) == 20 and sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 11))
    assert resampling.resample(docs.limit(0), docs.select("text")).collect() == []
    assert {r.weight for r in resampling.resample(docs, docs.select("text").limit(0)).collect()} != {0}
