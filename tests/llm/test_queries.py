"""Results of the corpus queries on small odd tables against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from creditlens.llm import queries
from creditlens.llm.frames import read


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, odd) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in read(spark, odd, "documents").select("doc_id", "text").collect()]


def _digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()).hexdigest()


def _same_rows(found, columns, want):
    assert Counter(tuple(r[c] for c in columns) for r in found) == Counter(want)


def test_credentials(spark, odd, texts):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    want = []
    for doc_id, text in texts:
        found = {
            "assign": [m.span() for m in assign.finditer(text) if len(m[2]) >= 6],
            "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
            "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
        }
        order = sorted((start, list(found).index(kind), kind, end) for kind, spans in found.items() for start, end in spans)
        want.append((doc_id, *map(len, found.values()), _digest((kind, start, end) for start, _, kind, end in order)))
    assert any(sum(row[1:4]) for row in want)
    _same_rows(queries.document_credentials(spark, odd).collect(), ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], want)


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data(spark, odd, texts):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and _luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    want = []
    for doc_id, text in texts:
        spans = [(kind, *m.span()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m[0])]
        counts = Counter(kind for kind, *_ in spans)
        want.append((doc_id, *[counts[k] for k in rules], _digest(spans)))
    assert any(sum(row[1:5]) for row in want)
    _same_rows(queries.document_personal_data(spark, odd).collect(), ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"], want)


@pytest.mark.parametrize("query, threshold", [(queries.document_quality, 0.5), (queries.document_toxicity, 0.7)])
def test_classifiers_hold_out_a_third_and_score_every_row(spark, odd, texts, query, threshold):
    found = query(spark, odd).collect()
    _same_rows(found, ["doc_id"], [(doc_id,) for doc_id, _ in texts])
    for r in found:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= threshold)
        if r.doc_id is not None:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)


def test_nearest_vectors(spark, odd):
    usable = {
        (r.vec_id, tuple(int(np.floor(64 * float(x))) for x in r.embedding))
        for r in read(spark, odd, "embeddings").collect()
        if r.vec_id is not None and r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)
    }
    want = []
    for own, query in usable:
        if own % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in usable if i != own and len(v) == len(query))
            want += [(own, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    assert want
    _same_rows(queries.nearest_embeddings(spark, odd).collect(), ["query_id", "rank", "vec_id", "score"], want)
