"""Text quality by histogram gradient-boosted trees over document statistics.

The statistics describe a text's surface: repetition, mix of signs, word and line lengths.  Trees
are grown on binned statistics of a bounded labelled sample, then laid out as flat arrays, so that a
batch of documents walks down all trees by array indexing.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.frames import even_sample

#: Labelled documents that the trees are fitted on, about; more are sampled evenly by id.
TRAINING_DOCS = 20_000
TREES, DEPTH, BINS = 80, 4, 64
RATE, LEAST_HESSIAN, RIDGE = 0.15, 2.0, 1.0
THRESHOLD = 0.5

STATISTICS = (
    "words", "distinct_words", "commonest_word", "repeated_neighbours", "word_length", "longest_word", "lines", "distinct_lines",
    "repeated_text", "upper", "digits", "stops", "symbols", "spaces", "other_alphabets", "ends_with_stop",
)
_UPPER, _DIGIT, _STOP, _SPACE, _LETTER, _WIDE = range(6)
_CLASS = np.array(
    [
        _UPPER if 65 <= c <= 90 else _LETTER if 97 <= c <= 122 else _DIGIT if 48 <= c <= 57 else _STOP if chr(c) in ".,;:?'\"()-"
        else _SPACE if c in (9, 10, 13, 32) else _WIDE if c > 127 else 6
        for c in range(256)
    ]
)


def statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a whole text; all zero for null, empty and blank ones."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    signs = np.bincount(_CLASS, weights=np.bincount(data, minlength=256), minlength=7) / len(data)
    counts, lines = Counter(words), [x for x in text.split("\n") if x.strip()]
    lengths = list(map(len, words))
    pairs = len(set(zip(words, words[1:], words[2:])))
    return [
        float(np.log1p(len(words))), len(counts) / len(words), max(counts.values()) / len(words), sum(map(str.__eq__, words, words[1:])) / len(words),
        sum(lengths) / len(words), float(np.log1p(max(lengths))), len(lines) / len(words), len(set(lines)) / len(lines),
        1 - pairs / max(1, len(words) - 2), *signs[[_UPPER, _DIGIT, _STOP, 6, _SPACE, _WIDE]].tolist(), float(words[-1][-1] in ".!?"),
    ]


@dataclass
class Trees:
    """Boosted trees of equal depth: node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``."""

    column: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        depth = self.leaf.shape[1].bit_length() - 1 if len(self.leaf) else 0
        trees = np.arange(len(self.leaf))[None, :]
        at = np.zeros((len(rows), len(self.leaf)), dtype=np.int64)
        each = np.arange(len(rows))[:, None]
        for _ in range(depth):
            at = 2 * at + 1 + (rows[each, self.column[trees, at]] > self.limit[trees, at])
        total = self.start + self.leaf[trees, at - (2**depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Grow trees on second-order gradients of the logistic loss, level by level from histograms."""
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    start, inner = float(np.log(rate / (1 - rate))), 2**DEPTH - 1
    trees = Trees(np.zeros((TREES, inner), int), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), start)
    if len(np.unique(labels)) < 2:
        return trees
    n, width = rows.shape
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(edges[:, c], rows[:, c], side="left") for c in range(width)], axis=1)
    cells = bins + np.arange(width) * BINS
    margin = np.full(n, start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, curve, at = labels - p, p * (1 - p), np.zeros(n, dtype=np.int64)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            where = ((at - first)[:, None] * (width * BINS) + cells).ravel()
            g, h = (np.bincount(where, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2) for x in (slope, curve))
            gain = g**2 / (h + RIDGE) + (g[:, :, -1:] - g) ** 2 / (h[:, :, -1:] - h + RIDGE) - g[:, :, -1:] ** 2 / (h[:, :, -1:] + RIDGE)
            gain[(h < LEAST_HESSIAN) | (h[:, :, -1:] - h < LEAST_HESSIAN)] = 0
            best = gain[:, :, :-1].reshape(nodes, -1)
            column, cut = np.divmod(best.argmax(axis=1), BINS - 1)
            useful = best.max(axis=1) > 1e-9
            trees.column[t, first : first + nodes] = column
            trees.limit[t, first : first + nodes] = np.where(useful, edges[cut, column], np.inf)
            here = at - first
            at = 2 * at + 1 + (rows[np.arange(n), column[here]] > trees.limit[t, at])
        leaf = at - inner
        trees.leaf[t] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + RIDGE)
        margin += trees.leaf[t, leaf]
    return trees


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", training_docs: int = TRAINING_DOCS) -> Trees:
    """Fit the trees on ``docs`` joined to ``labels`` (``doc_id`` and a 0/1 column).

    Null labels are left out.  With no labelled documents, or only one class, every score is the same.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("__label"))
    sample = even_sample(known, "doc_id", training_docs)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = texts.select(_statistics_of("text").alias("x"), "__label").toPandas()
    x = np.array(rows["x"].tolist(), dtype=np.float64).reshape(-1, len(STATISTICS))
    return fit(x, rows["__label"].to_numpy(dtype=np.float64))


def _statistics_of(text: str):
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array((statistics(t.as_py()) for t in texts), type=pa.list_(pa.float64()))

    return measured(F.col(text))


def score(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """``docs`` with ``quality``, from 0 to 1.  Null, empty and blank texts have all statistics at zero and are scored like any other."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t.as_py()) for t in texts]).reshape(-1, len(STATISTICS))
        return pa.array(shared.value.score(rows), type=pa.float64())

    return docs.withColumn("quality", scores(F.col(text)))
