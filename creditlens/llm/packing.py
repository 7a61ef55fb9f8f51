"""Packs documents into training sequences of several permitted lengths.

Documents are placed longest first, each into the fullest open sequence that still has room.  If
none has, a sequence opens whose length costs least for what it can still receive.  In the end
every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Cost of a sequence in token units: its length, attention over it, and the overhead of one more sequence.
ATTENTION, OVERHEAD = 1 / 65536, 64
#: Documents dealt to a task, about; enough to fill each other's gaps.
DOCUMENTS_TOGETHER = 10_000
#: Tasks at most; beyond that each packs several blocks, one after the other.
MOST_TASKS = 5_000
#: Pieces packed together at most, which bounds a task's memory where documents are very long.
BLOCK = 200_000


def sequence_cost(capacity: int) -> float:
    return capacity + ATTENTION * capacity**2 + OVERHEAD


def best_fit(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES) -> tuple[list[int], list[int], list[int]]:
    """Sequence and offset of every piece, and the length of every sequence.

    No piece may exceed the largest capacity.  Ties go to the earlier piece and sequence.
    """
    capacities = tuple(sorted(capacities))
    costs = [sequence_cost(c) for c in capacities]
    left, room, filled = sum(lengths), [], []
    at, offset = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        place = bisect_left(room, (n, -1))
        if place < len(room):
            space, bin_ = room.pop(place)
        else:
            fits = range(bisect_left(capacities, n), len(capacities))
            space = capacities[min(fits, key=lambda k: costs[k] / max(1, min(capacities[k], left)))]
            bin_ = len(filled)
            filled.append(0)
        at[i], offset[i] = bin_, filled[bin_]
        filled[bin_] += n
        left -= n
        insort(room, (space - n, bin_))
    return at, offset, [capacities[bisect_left(capacities, n)] for n in filled]


def pack(docs: DataFrame, doc_id: str = "doc_id", length: str = "n_tokens", capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Where each document goes: one row for each piece.

    Columns: the document's id, ``piece`` (from 0), ``start`` of the piece within the document,
    ``length``, ``sequence_id``, ``capacity`` of that sequence and the piece's ``offset`` in it.
    A document longer than every capacity is cut into pieces; all others stay whole.  Null and
    zero lengths make an empty piece, so no document is lost; repeated rows are packed as often as
    they occur.  Ids and lengths are dealt into even blocks first, so small input files waste no room.
    """
    key = docs.schema[doc_id].dataType
    largest = max(capacities)
    schema = StructType(
        [StructField("doc_id", key), StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType())]
        + [StructField("sequence_id", StringType()), StructField("capacity", LongType()), StructField("offset", LongType())]
    )
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        rows: list[tuple] = []

        def close() -> pa.RecordBatch:
            at, offset, sizes = best_fit([r[3] for r in rows], capacities)
            names = [f"{part}-{block}-{b}" for b in range(len(sizes))]
            columns = [*zip(*rows), [names[b] for b in at], [sizes[b] for b in at], offset]
            return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            for name, n in zip(batch["doc_id"].to_pylist(), batch["length"].to_pylist()):
                for piece, start in enumerate(range(0, max(n, 1), largest)):
                    rows.append((name, piece, start, min(largest, n - start)))
                    if len(rows) == BLOCK:
                        yield close()
                        rows, block = [], block + 1
        if rows:
            yield close()

    lengths = F.greatest(F.coalesce(F.col(length).cast("long"), F.lit(0)), F.lit(0))
    tasks = min(MOST_TASKS, max(1, -(-docs.count() // DOCUMENTS_TOGETHER)))
    dealt = docs.select(F.col(doc_id).alias("doc_id"), lengths.alias("length")).repartition(tasks)
    # Sorted, as rows arrive in any order and ties go to the earlier one.
    return dealt.sortWithinPartitions("doc_id", "length").mapInArrow(packed, schema)
