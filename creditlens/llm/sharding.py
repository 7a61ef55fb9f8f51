"""Deals rows out to shards of limited size by extendible hashing.

A row's place is a string of hash bits.  All rows start in one shard, and a shard that is too large
splits on the next bit, so the directory is only as deep as the data need.  The bits come from the
row's key first, which keeps equal keys together; a key too large for one shard splits on further
bits that differ from row to row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.frames import broadcast_if_small
from creditlens.session import stage

MAX_BYTES = 64 << 20
#: Bits measured beyond those that evenly filled shards would need; rows that need more are measured again.
SPARE_BITS = 4
PLACE_BITS = 62


def _cell(bits: int) -> Column:
    return F.shiftrightunsigned("__place", 64 - bits) if bits else F.lit(0).cast("long")


def _directory(placed: DataFrame, bits: int, max_bytes: int) -> DataFrame:
    """``(cell, shard)`` for each cell of ``bits`` hash bits; the shard is null where it needs more bits."""
    cells = placed.groupBy(_cell(bits).alias("cell")).agg(F.sum("__size").alias("size"), F.count("*").alias("n"))
    above = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)")
    )
    buckets = above.groupBy("depth", "prefix").agg(F.sum("size").alias("size"), F.sum("n").alias("n"))
    fitting = buckets.where((F.col("size") <= max_bytes) | (F.col("n") == 1) | (F.lit(bits) >= PLACE_BITS) & (F.col("depth") == bits))
    shallowest = above.select("cell", "depth", "prefix").join(fitting.select("depth", "prefix"), ["depth", "prefix"])
    shallowest = shallowest.groupBy("cell").agg(F.min(F.struct("depth", "prefix")).alias("at"))
    name = F.expr("if(at.depth = 0, '', lpad(bin(at.prefix), at.depth, '0'))")
    return cells.select("cell").join(shallowest, "cell", "left").select("cell", F.when(F.col("at").isNotNull(), name).alias("shard"))


def assign_shards(docs: DataFrame, key: str, size: Column, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``docs`` with ``shard``, the hash bits that its rows share, such that no shard exceeds ``max_bytes``.

    ``size`` is a row's size in bytes; null counts as 0.  A single row above the limit gets a shard
    of its own.  Null keys are one key like any other.  Rows that fit one shard, or an empty table,
    have the shard ``''``.  An older column ``shard`` is replaced.
    """
    row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 32)
    place = F.shiftleft(F.shiftrightunsigned(F.xxhash64(key), 32), 32).bitwiseOR(row)
    # Written once, so that a row keeps its place whenever it is read.
    placed = stage(docs.drop("shard").withColumns({"__place": place, "__size": F.coalesce(size.cast("long"), F.lit(0))}), "sharding")
    done, left, bits = None, placed, 0
    while True:
        total = left.agg(F.sum("__size")).first()[0] or 0
        bits = min(PLACE_BITS, bits + SPARE_BITS + math.ceil(math.log2(max(1.0, total / max_bytes))))
        directory = stage(_directory(left, bits, max_bytes), "sharding")
        joined = left.join(broadcast_if_small(directory.withColumnRenamed("cell", "__cell")), _cell(bits) == F.col("__cell"), "left").drop("__cell")
        full = joined.where("shard is not null")
        done = full if done is None else done.unionByName(full)
        if directory.where("shard is null").isEmpty():
            return done.drop("__place", "__size")
        left = stage(joined.where("shard is null").drop("shard"), "sharding")


def write_shards(docs: DataFrame, path: str, key: str, size: Column, max_bytes: int = MAX_BYTES) -> None:
    """Write ``docs`` to ``path``, one folder ``shard=...`` for each shard."""
    sharded = assign_shards(docs, key, size, max_bytes).withColumn("shard", F.concat(F.lit("s"), "shard"))
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
