"""Ranked lexical search against scoring every document for every query."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from creditlens.llm import lexical
from tests.llm.plain_words import plain_words


def _plain_search(docs, queries, hits=10):
    """``[(item, rank, doc, score)]`` for ``(id, text)`` pairs."""
    counts = [(i, Counter(plain_words(t))) for i, t in docs if plain_words(t)]
    total, words = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in queries:
        terms = {w: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[w] + 1))) for w in plain_words(text)}
        scored = []
        for i, c in counts:
            m = 10 + 90 * c.total() * total // words
            score = sum(weight * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, weight in terms.items())
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:hits])]
    return sorted(out, key=str)


def _tables(documents, spark, docs, queries):
    return documents(docs), spark.createDataFrame(queries, "item_id long, text string")


def test_search_equals_scoring_everything(documents, spark, monkeypatch):
    monkeypatch.setattr(lexical, "TERMS_AT_ONCE", 60)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(80)] + ["É", "Ñandú", "42"]
    text = lambda n: " ".join(w.upper() if rng.random() < 0.2 else w for w in rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(150)] + [(2000, None), (2001, "?!"), (None, docs[4][1]), (2002, text(5000))]
    queries = [(i, text(rng.randint(1, 15))) for i in range(25)] + [(100, "unheard"), (101, None), (102, "")]
    found = lexical.search(*_tables(documents, spark, docs, queries)).collect()
    assert sorted(map(tuple, found), key=str) == _plain_search(docs, queries)


def test_tree_leaves_out_subtrees(monkeypatch):
    rng = np.random.default_rng(4)
    kinds = np.repeat(np.arange(40), 100)
    frequency = np.zeros((4000, 42), dtype=np.int32)
    frequency[:, 0] = 1  # a word of every document
    frequency[np.arange(4000), 1 + kinds] = rng.integers(1, 5, 4000)
    tree = lexical.TermTree(frequency, np.full(4000, 100), np.arange(4000))
    scored = []
    score = lexical.impacts
    monkeypatch.setattr(lexical, "impacts", lambda f, m: scored.append(len(f)) or score(f, m))
    best = tree.search(np.array([0, 7]), np.array([1, 900]), [], 10)
    frequent = np.flatnonzero(frequency[:, 7] == 4)[:10]
    assert [-i for _, i in best] == frequent.tolist() and sum(scored) < 400


def test_same_keys_are_one_query_and_empty_tables(documents, spark):
    docs = [(1, "red green"), (2, "blue"), (3, "grey grey")]
    found = lexical.search(*_tables(documents, spark, docs, [(5, "red"), (5, "blue"), (None, "grey")])).collect()
    assert {(r.item_id, r.doc_id) for r in found} == {(5, 1), (5, 2), (None, 3)}
    assert sorted(r["rank"] for r in found) == [1, 1, 2]
    assert lexical.search(*_tables(documents, spark, [], [(5, "red")])).collect() == []
    assert lexical.search(*_tables(documents, spark, docs, [])).collect() == []
