"""Ranked lexical search of a whole corpus for many queries, with a tree of shared terms.

Documents are reduced to the terms that some query holds, the most frequent first, and laid into a tree
in which documents with the same first terms share a path.  Each subtree knows the highest frequency of every
term and the least length weight of its documents, which bound the score that any of them can reach.
Every query walks the tree depth-first, best subtree first, and leaves out subtrees that cannot reach its
lowest hit so far.  Tasks do so with their own documents; only their best hits are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from creditlens.llm.words import utf8_texts, word_pieces

HITS = 10
#: Different terms searched for at once; queries with more take further passes over the corpus.
TERMS_AT_ONCE = 8_192
#: Term frequencies that one tree holds, which bounds its memory: documents times terms.
TREE_CELLS = 1 << 24
#: Subtrees of at most so many documents are scored as a whole.
LEAF_DOCS = 64


def term_weights(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Thousandths of the logarithmic rarity of terms that occur in so many of all documents."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequencies.tolist()], dtype=np.int64)


def length_weights(terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """How strongly documents with so many terms are held back: 100 at average length, 10 for none."""
    return np.array([10 + 90 * n * documents // all_terms for n in terms.tolist()], dtype=np.int64)


def impacts(frequency: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to a score per unit of its weight; more for higher frequency, less for longer documents."""
    return 1_000_000_000 * frequency.astype(np.int64) // (1000 * frequency.astype(np.int64) + 8 * length)


@dataclass
class Node:
    """A subtree: its documents lie in a row in the tree's order; ``ceiling`` bounds what each term adds to a score."""

    first: int
    end: int
    ceiling: np.ndarray
    children: list["Node"] = field(default_factory=list)


class TermTree:
    """Documents in the order of their paths, as the rows of a table of term frequencies, and the subtrees over them.

    ``frequency`` has a column for each term, most frequent first.
    """

    def __init__(self, frequency: np.ndarray, length: np.ndarray, ids: np.ndarray):
        paths = [np.flatnonzero(row).astype(">u4").tobytes() for row in frequency]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        self._paths = [paths[i] for i in order]
        self.frequency, self.length, self.ids = frequency[order], length[order], ids[order]
        self.root = self._grow(0, len(order))

    def _node(self, first: int, end: int) -> Node:
        return Node(first, end, impacts(self.frequency[first:end].max(axis=0), self.length[first:end].min()))

    def _grow(self, first: int, end: int) -> Node:
        root = self._node(first, end)
        open_nodes = [root]
        while open_nodes:
            node = open_nodes.pop()
            if node.end - node.first > LEAF_DOCS:
                cuts = self._branches(node.first, node.end)
                node.children = [self._node(a, b) for a, b in zip(cuts, cuts[1:])] if len(cuts) > 2 else []
                open_nodes += node.children
        return root

    def _branches(self, first: int, end: int) -> list[int]:
        """Where the documents' paths part for the first time; small branches side by side are taken together."""
        low, high = self._paths[first], self._paths[end - 1]
        if low == high:
            return [first, end]
        # Paths are sorted, so what the first and the last one share is shared by all.
        size = min(len(low), len(high)) // 4
        other = np.flatnonzero(np.frombuffer(low, ">u4", size) != np.frombuffer(high, ">u4", size))
        place = 4 * int(other[0]) if len(other) else 4 * size
        cuts, branch = [first], first
        for i in range(first + 1, end):
            if self._paths[i][place : place + 4] != self._paths[i - 1][place : place + 4]:
                # A large branch stands alone; small ones are gathered until they fill a leaf.
                if i - cuts[-1] > LEAF_DOCS and branch > cuts[-1]:
                    cuts.append(branch)
                if i - cuts[-1] >= LEAF_DOCS:
                    cuts.append(i)
                branch = i
        if end - cuts[-1] > LEAF_DOCS and branch > cuts[-1]:
            cuts.append(branch)
        return [*cuts, end]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], hits: int) -> list[tuple[int, int]]:
        """The ``hits`` best ``(score, -row id)`` above score 0 of these documents and those in ``best``, best first."""
        open_nodes = [(int(self.root.ceiling[terms] @ weights), self.root)]
        while open_nodes:
            bound, node = open_nodes.pop()
            if bound <= 0 or len(best) == hits and bound < best[-1][0]:
                continue
            if node.children:
                ranked = sorted(((int(c.ceiling[terms] @ weights), i) for i, c in enumerate(node.children)))
                open_nodes += [(b, node.children[i]) for b, i in ranked]
                continue
            rows = slice(node.first, node.end)
            scores = impacts(self.frequency[rows][:, terms], self.length[rows, None]) @ weights
            least = max(1, best[-1][0]) if len(best) == hits else 1
            found = np.flatnonzero(scores >= least)
            if len(found):
                fresh = zip(scores[found].tolist(), (-self.ids[rows][found]).tolist())
                best = sorted([*best, *fresh], reverse=True)[:hits]
        return best


def query_terms(queries: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """``(key, terms)`` of every query that has a term, each term once; texts with the same key are one query."""
    arrow = pa.list_(pa.binary())

    @F.arrow_udf("array<binary>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({w for words in word_pieces(t) for w in words}) for t in utf8_texts(texts)], type=arrow)

    found = queries.select(F.col(key).alias("key"), F.explode(terms(F.col(text).cast("string"))).alias("term"))
    return found.groupBy("key").agg(F.collect_set("term").alias("terms"))


def corpus_counts(texts: DataFrame, terms: dict[bytes, int]) -> tuple[np.ndarray, int, int]:
    """In how many rows of ``texts`` (one text column) each term occurs, how many have any word, and all their words."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        # The last three places: words in no query, rows with words, and words.
        total = np.zeros(len(known) + 3, dtype=np.int64)
        for batch in batches:
            for text in utf8_texts(batch.column(0)):
                found, words = set(), 0
                for piece in word_pieces(text):
                    found.update(piece)
                    words += len(piece)
                total[[known[w] for w in found if w in known]] += 1
                total[-2:] += words > 0, words
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], names=["term", "n"])

    table = np.zeros(len(terms) + 3, dtype=np.int64)
    for term, n in texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        table[term] = n
    return table[: len(terms)], int(table[-2]), int(table[-1])


def _search_lot(docs: DataFrame, queries: list, key_type: str, hits: int) -> DataFrame:
    """The best hits that each task finds for ``queries``, rows of ``(key, terms)``."""
    spark = docs.sparkSession
    names = sorted({bytes(t) for q in queries for t in q.terms})
    frequencies, documents, all_terms = corpus_counts(docs.select("text"), {t: i for i, t in enumerate(names)})
    by_frequency = np.argsort(-frequencies, kind="stable")
    terms = {names[i]: rank for rank, i in enumerate(by_frequency.tolist())}
    weights = term_weights(frequencies[by_frequency], documents)
    wanted = []
    for q in queries:
        places = np.array(sorted(terms[bytes(t)] for t in q.terms))
        wanted.append((places, weights[places]))
    shared = spark.sparkContext.broadcast((terms, wanted))
    rows = max(LEAF_DOCS, TREE_CELLS // max(1, len(terms)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, wanted = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in wanted]
        frequency, sizes, ids = np.zeros((rows, len(terms) + 1), dtype=np.int32), [], []

        def look() -> None:
            n = len(ids)
            tree = TermTree(frequency[:n, :-1], length_weights(np.array(sizes), documents, all_terms), np.array(ids))
            for i, (places, weight) in enumerate(wanted):
                best[i] = tree.search(places, weight, best[i], hits)
            frequency[:n] = 0
            sizes.clear()
            ids.clear()

        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), utf8_texts(batch["text"])):
                size = 0
                for words in word_pieces(text):
                    found = np.fromiter(map(terms.get, words, repeat(len(terms))), dtype=np.int64, count=len(words))
                    frequency[len(ids)] += np.bincount(found, minlength=len(terms) + 1).astype(np.int32)
                    size += len(words)
                if frequency[len(ids), :-1].any():
                    sizes.append(size)
                    ids.append(doc)
                else:
                    frequency[len(ids)] = 0
                if len(ids) == rows:
                    look()
        if ids:
            look()
        out = [(i, -doc, score) for i, found in enumerate(best) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in out], pa.int64()) for c in range(3)], names=["query", "doc", "score"])

    found = docs.where("doc is not null").mapInArrow(search, "query long, doc long, score long")
    keys = spark.createDataFrame([(i, q.key) for i, q in enumerate(queries)], f"query long, key {key_type}")
    return found.join(F.broadcast(keys), "query").drop("query")


def search(
    docs: DataFrame, queries: DataFrame, hits: int = HITS, doc_key: str = "doc_id", query_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``hits`` best documents for every query: ``query_key``, ``rank``, ``doc_key`` and ``score``.

    Both tables have their texts in the column ``text``; ``doc_key`` is an integer column.  Documents rank by
    BM25 in whole numbers, equal scores by ascending id, and only scores above 0 count, so a query may have
    fewer hits or none.  Null and wordless texts are neither found nor counted, and such queries find nothing.
    Queries with the same key are one query with the terms of all, null keys included.  Documents that repeat
    are found each time, and rows without an id are counted but never found.  An empty table on either side gives an empty result.
    """
    key_type = queries.schema[query_key].dataType.simpleString()
    corpus = docs.select(F.col(doc_key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    terms = query_terms(queries, query_key, text)
    lots = -(-(terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE)
    found = docs.sparkSession.createDataFrame([], f"doc long, score long, key {key_type}")
    for lot in range(lots):
        queries_in_lot = terms.where(F.pmod(F.xxhash64("key"), F.lit(lots)) == lot).orderBy("key").collect()
        if queries_in_lot:
            found = found.unionByName(_search_lot(corpus, queries_in_lot, key_type, hits))
    best_first = Window.partitionBy("key").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= hits)
    return ranked.select(F.col("key").alias(query_key), "rank", F.col("doc").alias(doc_key), "score")
