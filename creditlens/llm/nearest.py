"""Exact search for the vectors with the largest inner products.

The vectors are dealt over shards, and each shard is a KD-tree: median splits with tight bounding
boxes.  A query visits the most promising box first and leaves out boxes that cannot hold anything
better than its k-th result so far.  That k-th result comes from a first shard and is passed on to
the search of all others.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import stage

K = 20
SHARD_ROWS, QUERIES_AT_ONCE = 8_192, 8_192
LEAF_ROWS = 512
#: Factor by which components are enlarged before they are cut to whole numbers.
SCALE = 64
NO_FLOOR = -(2**63)


def whole_components(vector: str, scale: int = SCALE) -> Column:
    """Components as whole numbers; null if the vector is null or holds null or non-finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class KdTree:
    """Median splits along the widest side of each box, down to ``LEAF_ROWS`` rows or a single point."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.low, self.high, self.least_id, self.children, self.members = [], [], [], [], []
        self._grow(np.arange(len(ids)))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, members: np.ndarray) -> int:
        node, held = len(self.children), self.rows[members]
        low, high = held.min(axis=0), held.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.least_id.append(int(self.ids[members].min()))
        self.children.append(None)
        self.members.append(None)
        side = int((high - low).argmax()) if len(low) else 0
        if len(members) <= LEAF_ROWS or high[side] == low[side]:
            self.members[node] = members[np.argsort(self.ids[members], kind="stable")]
            return node
        order = np.argsort(held[:, side], kind="stable")
        half = len(order) // 2
        self.children[node] = (self._grow(members[order[:half]]), self._grow(members[order[half:]]))
        return node

    def search(self, own_id: int, query: np.ndarray, bounds: np.ndarray, floor: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` rows but ``own_id``, ties to the smaller id; rows below ``floor`` may be left out."""
        best_ids, best = np.empty(0, dtype=np.int64), np.empty(0, dtype=self.rows.dtype)
        last: tuple = (floor, np.inf)
        queue = [(-bounds[0], self.least_id[0], 0)]
        while queue:
            bound, least_id, node = heappop(queue)
            if -bound < last[0]:
                break
            if -bound == last[0] and least_id > last[1]:
                continue
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= last[0]:
                        heappush(queue, (-bounds[child], self.least_id[child], child))
                continue
            members = self.members[node]
            scores = self.rows[members] @ query
            keep = (scores >= last[0]) & (self.ids[members] != own_id)
            ids, scores = np.concatenate([best_ids, self.ids[members][keep]]), np.concatenate([best, scores[keep]])
            order = np.lexsort((ids, -scores))[:k]
            best_ids, best = ids[order], scores[order]
            if len(best) == k:
                last = (best[-1], best_ids[-1])
        return best_ids, best


def _search_shard(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(queries) and len(rows):
        q, r = (np.array(x["v"].tolist(), dtype=np.int64).reshape(len(x), -1) for x in (queries, rows))
        # Floating-point products are exact, and faster, while all sums stay below 2 ** 53.
        exact = float(np.abs(q).max(initial=0)) * float(np.abs(r).max(initial=0)) * max(1, q.shape[1]) < 2**53
        q, r = (q.astype(np.float64), r.astype(np.float64)) if exact else (q, r)
        tree = KdTree(rows["id"].to_numpy(), r)
        bounds = np.maximum(q, 0) @ tree.high.T + np.minimum(q, 0) @ tree.low.T
        for own, vector, bound, floor in zip(queries["id"], q, bounds, queries["floor"]):
            ids, scores = tree.search(own, vector, bound, floor, k)
            found.append((np.full(len(ids), own), ids, scores))
    columns = [np.concatenate(c).astype(np.int64) if found else np.empty(0, np.int64) for c in (zip(*found) if found else [()] * 3)]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every query.

    Both have ``id`` (long) and ``v`` (array of long); scores must fit a long.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and rows with the query's
    own id are left out.  Rows with a null id or vector take no part, and rows that repeat an id
    together with its vector count once.  Only vectors of equal length are compared.
    """
    clean = lambda df: df.where("id is not null and v is not null").select("id", "v", F.size("v").alias("n")).distinct()
    rows, asked = stage(clean(vectors), "nearest"), stage(clean(queries), "nearest")
    shards, lots = max(1, -(-rows.count() // SHARD_ROWS)), max(1, -(-asked.count() // QUERIES_AT_ONCE))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id", "v"), F.lit(shards)).cast("int"))
    asked = asked.withColumn("lot", F.pmod(F.xxhash64("id", "v"), F.lit(lots)).cast("int"))

    def search(rows: DataFrame, asked: DataFrame) -> DataFrame:
        key = ["n", "lot", "shard"]
        pairs = asked.groupBy(*key).cogroup(rows.withColumn("lot", every(lots)).groupBy(*key))
        return pairs.applyInPandas(lambda q, r: _search_shard(q, r, k), "query_id long, vec_id long, score long")

    first = stage(search(rows.where("shard = 0"), asked.withColumns({"shard": F.lit(0), "floor": F.lit(NO_FLOOR)})), "nearest")
    floors = first.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("floor"))
    floors = floors.where(F.col("found") == k).select(F.col("query_id").alias("id"), "floor")
    informed = asked.join(floors, "id", "left").fillna(NO_FLOOR, "floor")
    rest = search(rows.where("shard > 0"), informed.withColumn("shard", every(shards)).where("shard > 0"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
