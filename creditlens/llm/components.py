"""Connected components of a graph given as an edge table.

Alternating star contractions: every node hooks its neighbours to the smallest node it sees
until each component is one star around its smallest node.  Edges never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.frames import salted_join
from creditlens.session import stage


def _hook(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of every node ``u`` to the smallest node around ``u``.

    ``upward`` moves the neighbours above ``u``; otherwise ``u`` and those below it move.
    """
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if upward:
        both = both.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        both = both.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    near = salted_join(both, least, "u", "v")
    if upward:
        out = near.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = near.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """One row ``(node, root)`` for every node of ``edges`` that is not its component's smallest.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; loops, repeated and reversed
    edges are fine, rows with a null end are left out.  No edges give an empty table.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        edges = stage(edges, "components")
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == seen or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        edges = _hook(_hook(edges, upward=True), upward=False)
