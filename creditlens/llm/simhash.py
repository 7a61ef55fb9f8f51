"""Near-duplicate detection by SimHash with bit-sliced comparison.

A fingerprint holds one bit per majority vote of its document's shingle hashes.  Fingerprints
within a few bits of each other must agree on most of their eight bytes, so every fingerprint
is filed under each choice of that many bytes.  Those that share a file can only differ in the
remaining bits, which bounds a file's size whatever the data.  Inside a file the free bits are
stored as vertical planes and compared for many fingerprints at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from creditlens.llm.components import connected_components
from creditlens.llm.frames import salted_join
from creditlens.session import stage

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Shingles whose bits are counted at once, which bounds the memory that a long text takes.
COUNTED_AT_ONCE = 100_000
#: Fingerprints compared with a whole file at once.
COMPARED_AT_ONCE = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 when it has no words.

    Words are runs without ASCII white space, with A-Z in lower case.  A text of fewer words
    than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    h = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return h(b" ".join(words), HASH_SEED)
    runs = zip(*(words[i:] for i in range(shingle_words)))
    total = len(words) - shingle_words + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, COUNTED_AT_ONCE):
        n = min(COUNTED_AT_ONCE, total - start)
        hashes = np.fromiter((h(b" ".join(next(runs)), HASH_SEED) for _ in range(n)), dtype="<u8", count=n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a column ``fp``: the fingerprint as a signed long."""

    @pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn("fp", signed(F.col(text)))


def within(queries: np.ndarray, planes: np.ndarray, shifts: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints are within ``max_bits`` of each query, as rows of packed bits.

    ``planes`` holds bit ``shifts[i]`` of all fingerprints in row ``i``, 64 to a word.  The
    distances are kept as binary counters, one vertical bit plane each, to which a carry-save
    step adds a plane of differences.  The rest is skipped once every distance is too large.
    """
    digits = [np.zeros((len(queries), planes.shape[1]), dtype=np.uint64) for _ in range((max_bits + 1).bit_length())]
    over = np.zeros_like(digits[0])
    for plane, shift in zip(planes, shifts):
        flip = np.where((queries >> shift) & np.uint64(1), np.uint64(2**64 - 1), np.uint64(0))
        carry = plane[None, :] ^ flip[:, None]
        for digit in digits:
            held = digit & carry
            digit ^= carry
            carry = held
        over |= carry
        above = over.copy()
        equal = ~over
        for place in reversed(range(len(digits))):
            if max_bits >> place & 1:
                equal &= digits[place]
            else:
                above |= equal & digits[place]
                equal &= ~digits[place]
        over = above
        if (over == np.uint64(2**64 - 1)).all():
            break
    return ~over


def spanning_links(members: np.ndarray, free_bits: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same members as all pairs within ``max_bits`` would, one less than members at most.

    ``members`` are distinct and differ only in ``free_bits``.
    """
    n = len(members)
    if n == 2:
        near = (int(members[0]) ^ int(members[1])).bit_count() <= max_bits
        return [(0, 1)] if near else []
    shifts = np.array([i for i in range(64) if free_bits >> i & 1], dtype=np.uint64)
    bits = np.zeros((len(shifts), -(-n // 64) * 64), dtype=np.uint8)
    bits[:, :n] = (members[None, :] >> shifts[:, None]) & np.uint64(1)
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    fresh, links = np.ones(n, dtype=bool), []
    for first in range(n):
        if not fresh[first]:
            continue
        fresh[first] = False
        edge = [first]
        while edge:
            now, edge = edge[:COMPARED_AT_ONCE], edge[COMPARED_AT_ONCE:]
            near = np.unpackbits(within(members[now], planes, shifts, max_bits).view(np.uint8), axis=1, count=n, bitorder="little")
            for query, row in zip(now, near.astype(bool)):
                found = np.flatnonzero(row & fresh)
                fresh[found] = False
                edge.extend(found.tolist())
                links.extend((query, x) for x in found.tolist())
    return links


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` lying within ``max_bits`` (0 to 7) of each other."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    masks = [sum(0xFF << 8 * byte for byte in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).cast("short").alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)])
    files = (
        distinct.select("fp", F.explode(keys).alias("key"))
        .groupBy("key.choice", "key.shared")
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
        .select("choice", "fps")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for choice, fps in zip(batch["choice"], batch["fps"]):
                fps = np.asarray(fps, dtype=np.int64)
                for i, j in spanning_links(fps.view(np.uint64), ~masks[choice] & (1 << 64) - 1, max_bits):
                    a.append(fps[i])
                    b.append(fps[j])
            yield pd.DataFrame({"a": np.array(a, dtype=np.int64), "b": np.array(b, dtype=np.int64)})

    return files.mapInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id
    that chains of fingerprints at most ``max_bits`` apart reach.  Null, empty and blank texts
    have fingerprint zero and group like any other.  Repeated rows come back as often as they
    went in; a null id stays null and never names a group.  An empty table gives an empty one.
    """
    prints = stage(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words).select("doc_id", "fp"), "simhash")
    distinct = stage(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "simhash")
    roots = connected_components(link_fingerprints(distinct.select("fp"), max_bits))
    members = roots.select(F.col("node").alias("fp"), "root").unionByName(roots.select(F.col("root").alias("fp"), "root").distinct())
    named = members.join(distinct, "fp").groupBy("root").agg(F.min("least_id").alias("component_id"))
    linked = salted_join(members, named, "root", "fp").select("fp", "component_id")
    groups = stage(
        distinct.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "least_id").alias("component_id")), "simhash"
    )
    return prints.join(groups, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat an id count as copies of one document.  Rows without an id cannot be
    named as a group's document and are kept.
    """
    kept = near_duplicates(docs, doc_id, text, **options).where("doc_id = component_id").select("doc_id").distinct()
    rows = docs.join(kept.withColumnRenamed("doc_id", "__kept"), F.col(doc_id) == F.col("__kept")).drop("__kept")
    order = F.row_number().over(Window.partitionBy(doc_id).orderBy(F.xxhash64(text)))
    once = rows.withColumn("__copy", order).where("__copy = 1").drop("__copy")
    return once.unionByName(docs.where(F.col(doc_id).isNull()))
