"""A task that packs several blocks, as on collections with more documents than tasks."""

from __future__ import annotations

from collections import defaultdict

from creditlens.llm import packing


def test_blocks_of_one_task_share_no_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "MOST_TASKS", 1)
    monkeypatch.setattr(packing, "DOCUMENTS_TOGETHER", 10)
    monkeypatch.setattr(packing, "BLOCK", 25)
    docs = spark.range(100).selectExpr("id as doc_id", "id * 7 % 90 as n_tokens")
    sequences = defaultdict(list)
    for r in packing.pack(docs, capacities=(64, 128)).collect():
        sequences[r.sequence_id, r.capacity].append((r.offset, r.offset + r.length, r.doc_id))
    assert sorted(d for rows in sequences.values() for *_, d in rows) == list(range(100))
    assert len({s.rsplit("-", 1)[0] for s, _ in sequences}) == 4
    for (_, capacity), rows in sequences.items():
        rows.sort()
        assert all(a[1] <= b[0] for a, b in zip(rows, rows[1:])) and rows[-1][1] <= capacity
