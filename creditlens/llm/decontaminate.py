"""Finds benchmark passages, also reworded ones, in a corpus by latent semantic retrieval.

Benchmark passages become TF-IDF vectors, weighted by how rare their words are in the whole corpus.  A
randomised singular value decomposition, summed up over the executors, gives the latent space that
spans them.  Windows of every document are projected into it and compared by cosine.  Runs of words
that a document shares with a passage are looked up besides, as foreign words in a window can outweigh
a passage that has become common.  What comes close is then checked word by word: the longest common subsequence must cover most of the
passage, or a good part of it together with the passage's answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Words of a benchmark passage; longer items are cut into several.
PASSAGE_WORDS = 64
#: Words between the starts of an item's passages, so that any excerpt as long as a passage holds most of one.
PASSAGE_STEP = 16
#: Documents are summed in blocks of so many words; a window is 2 to 5 blocks, as its passage is long.
BLOCK_WORDS = 16
LONG_WINDOW = PASSAGE_WORDS // BLOCK_WORDS + 1
RANK = 128
LEAST_COSINE = 0.75
#: Words in a row that are looked up as they are.
RUN_WORDS = 4
#: Shared runs looked at together, which bounds the memory that a phrase of many passages takes.
RUNS_AT_ONCE = 4096
#: Share of a passage's words that must recur in order; less is enough where its answer recurs too.
SAME_WORDING, SAME_WITH_ANSWER, SAME_ANSWER = 0.8, 0.6, 0.8
#: Last words of an item that count as its answer if it has no column for it.
ANSWER_WORDS = 8
#: Benchmark items searched for at once; each lot is small enough to broadcast, and more take more passes.
ITEMS_AT_ONCE = 5_000
#: Words looked at together, which bounds the memory that a batch or a long text takes.
WORDS_AT_ONCE = 200_000
#: Words whose rows of the latent space a task sends back together.
WORDS_IN_SLICE = 1024
PUNCTUATION = ".,;:!?\"'()[]{}*#%&$<>|_-/\\…«»„“”‘’¿¡"


def words_of(text: str | None) -> list[str]:
    """Lower-case words without the punctuation around them."""
    text = (text or "").lower()
    for sign in PUNCTUATION:
        if sign in text:
            text = text.replace(sign, " ")
    return text.split()


def word_ids(text: str | None, words: dict[str, int]) -> np.ndarray:
    """The numbers of a text's words, in order; those not in ``words`` get the number after the last."""
    found = words_of(text)
    return np.fromiter(map(words.get, found, repeat(len(words))), dtype=np.int32, count=len(found))


@dataclass
class Passage:
    item: object
    words: np.ndarray
    answer: np.ndarray


def run_keys(ids: np.ndarray) -> np.ndarray:
    """A hash of the ``RUN_WORDS`` words from each place on."""
    keys = np.zeros(max(0, len(ids) - RUN_WORDS + 1), dtype=np.uint64)
    for i in range(RUN_WORDS):
        keys = (keys + ids[i : i + len(keys)].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return keys


@dataclass
class LatentIndex:
    """The benchmark's words and passages, each word's latent vector and the passages' by window length."""

    words: dict[str, int]
    passages: list[Passage]
    vectors: np.ndarray
    groups: list[tuple[int, np.ndarray, np.ndarray]]

    def __post_init__(self):
        self.useful = self.vectors.any(axis=1)
        keys = [run_keys(p.words) for p in self.passages]
        sizes = np.array([len(k) for k in keys], dtype=np.int64)
        runs = np.concatenate([np.zeros(0, np.uint64), *keys])
        order = np.argsort(runs, kind="stable")
        self.runs = runs[order]
        self.run_passage = np.repeat(np.arange(len(keys)), sizes)[order]
        self.run_place = (np.arange(len(runs)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[order]
        # Most runs of a text are in no passage, which one look at this table tells.
        self.known_run = np.zeros(1 << 22, dtype=bool)
        self.known_run[self.runs >> np.uint64(42)] = True
        # Each replaced word breaks RUN_WORDS runs at most; so many are left in a copy.
        lengths = np.array([len(p.words) for p in self.passages], dtype=np.int64)
        replaced = lengths - np.ceil(SAME_WORDING * lengths).astype(np.int64)
        self.least_runs = np.maximum(1, lengths - RUN_WORDS + 1 - RUN_WORDS * replaced)

    def cosine(self, number: int, words: np.ndarray) -> float:
        """How near ``words`` are to a passage in the latent space."""
        a, b = self.vectors[self.passages[number].words].sum(axis=0), self.vectors[words].sum(axis=0)
        return float(a @ b / max(float(np.linalg.norm(a) * np.linalg.norm(b)), 1e-12))


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each place of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for x in b.tolist():
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def document_frequencies(docs: DataFrame, words: dict[str, int], text: str = "text") -> tuple[np.ndarray, int]:
    """In how many of all documents each word occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(words)
    schema = pa.schema([("word", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, last = np.zeros(len(shared.value) + 2, dtype=np.int64), np.full(len(shared.value) + 1, -1)
        rows = 0
        for batch in batches:
            for t in batch["text"]:
                found = word_ids(t.as_py(), shared.value)
                fresh = found[last[found] != rows]
                last[fresh] = rows
                total[np.unique(fresh)] += 1
                rows += 1
        total[-2:] = 0, rows
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], schema=schema)

    table = np.zeros(len(words) + 2)
    for word, n in docs.select(F.col(text).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        table[word] = n
    return table[: len(words)], int(table[-1])


def latent_space(items: DataFrame, words: dict[str, int], weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix, by a randomised range finder.

    Each task multiplies its own rows; only sums of the size words x rank reach the driver.
    """
    rng = np.random.default_rng(7)
    rank = min(rank, max(1, len(words)))
    base = rng.standard_normal((len(words), rank))
    spark = items.sparkSession

    def multiplied(base: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast((words, weights, base))

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, weight, base = shared.value
            total = np.zeros_like(base)
            for batch in batches:
                for t in batch["text"]:
                    found, n = np.unique(word_ids(t.as_py(), names), return_counts=True)
                    n, found = n[found < len(names)], found[found < len(names)]
                    row = n * weight[found]
                    row /= max(float(np.linalg.norm(row)), 1e-12)
                    total[found] += row[:, None] * (row @ base[found])[None, :]
            # In slices, as one large value is copied several times on its way.
            for start in range(0, len(total), WORDS_IN_SLICE):
                part = total[start : start + WORDS_IN_SLICE].tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([part], type=pa.binary())], names=["start", "part"])

        total = np.zeros_like(base)
        for start, part in items.select("text").mapInArrow(task, "start long, part binary").toLocalIterator():
            total[start : start + WORDS_IN_SLICE] += np.frombuffer(part).reshape(-1, base.shape[1])
        return total

    for _ in range(2):
        base = np.linalg.qr(multiplied(base))[0]
    return base


def build_index(docs: DataFrame, items: DataFrame, text: str = "text") -> LatentIndex:
    """Index the benchmark ``items`` (``item_id``, ``text``, ``answer``), weighted by the words of all ``docs``."""
    rows = [r for r in items.collect() if r.text and r.text.split()]
    names = sorted({w for r in rows for w in words_of(f"{r.text} {r.answer or ''}")})
    words = {w: i for i, w in enumerate(names)}
    passages = []
    for r in rows:
        found = word_ids(r.text, words)
        answer = word_ids(r.answer, words) if r.answer else found[-ANSWER_WORDS:]
        # The end of a long item also counts by itself, however short its last passage is.
        cuts = {*range(0, max(1, len(found) - BLOCK_WORDS), PASSAGE_WORDS), *range(0, len(found) - PASSAGE_WORDS, PASSAGE_STEP), max(0, len(found) - PASSAGE_WORDS)}
        passages += [Passage(r.item_id, found[c : c + PASSAGE_WORDS], answer) for c in sorted(cuts) if len(found)]
    frequency, total = document_frequencies(docs, words, text)
    # Never 0: a passage copied into most documents makes all its words common.
    weights = np.log1p((total + 1) / (frequency + 1))
    if not passages:
        return LatentIndex({}, [], np.zeros((1, 1), np.float32), [])
    base = latent_space(items, words, weights)
    vectors = np.vstack([weights[:, None] * base, np.zeros(base.shape[1])]).astype(np.float32)
    known = np.array([vectors[p.words].sum(axis=0) for p in passages])
    known /= np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-12)
    # A passage that starts within a block needs one more; of two windows, one then holds most of it.
    widths = np.array([max(1, round(len(p.words) / BLOCK_WORDS)) + 1 for p in passages])
    groups = [(int(n), np.flatnonzero(widths == n), known[widths == n]) for n in np.unique(widths)]
    return LatentIndex(words, passages, vectors, groups)


def candidates(index: LatentIndex, ids: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """``(block, blocks, passage, cosine)`` of every window of ``ids`` that is near a passage."""
    blocks = ids.reshape(-1, BLOCK_WORDS)
    sums = np.zeros((len(blocks) + LONG_WINDOW, index.vectors.shape[1]), dtype=np.float32)
    for place in range(BLOCK_WORDS):
        telling = np.flatnonzero(index.useful[blocks[:, place]])
        sums[telling] += index.vectors[blocks[telling, place]]
    for width, which, known in index.groups:
        window = sum(sums[i : len(sums) - LONG_WINDOW + 1 + i] for i in range(width))
        window /= np.maximum(np.linalg.norm(window, axis=1, keepdims=True), 1e-9)
        for start in range(0, len(window), 4096):
            near = window[start : start + 4096] @ known.T
            for block, column in np.argwhere(near >= LEAST_COSINE).tolist():
                yield start + block, width, int(which[column]), float(near[block, column])


def shared_runs(index: LatentIndex, ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(place, start, passage)`` of every passage that recurs with no more than some words replaced.

    ``place`` is where the first shared run stands, ``start`` where the whole passage would begin.
    """
    keys = run_keys(ids)
    places = np.flatnonzero(index.known_run[keys >> np.uint64(42)])
    first, last = (np.searchsorted(index.runs, keys[places], side) for side in ("left", "right"))
    shared = last > first
    places, first, counts = places[shared], first[shared], (last - first)[shared]
    # Pieces overlap by a passage, so that each copy lies whole in one of them.
    for begin in range(0, len(places), RUNS_AT_ONCE):
        piece = slice(begin, begin + RUNS_AT_ONCE + PASSAGE_WORDS)
        n = counts[piece]
        entry = np.repeat(first[piece] - np.cumsum(n) + n, n) + np.arange(n.sum())
        place, passage = np.repeat(places[piece], n), index.run_passage[entry]
        start = place - index.run_place[entry]
        _, one, runs = np.unique(passage * (len(ids) + PASSAGE_WORDS) + start + PASSAGE_WORDS, return_index=True, return_counts=True)
        one = one[runs >= index.least_runs[passage[one]]]
        yield from zip(place[one].tolist(), start[one].tolist(), passage[one].tolist())


def same_passage(passage: Passage, words: np.ndarray, present: np.ndarray) -> float:
    """Share of the passage that recurs in order in ``words``, or 0 if that doesn't make it a copy.

    ``present`` has a false entry for every word number and is left that way.
    """
    present[words] = True
    recurring = np.count_nonzero(present[passage.words])
    present[words] = False
    if recurring < SAME_WITH_ANSWER * len(passage.words):
        return 0.0  # not even in another order
    share = common_length(passage.words, words) / len(passage.words)
    if share >= SAME_WORDING:
        return share
    if share >= SAME_WITH_ANSWER and common_length(passage.answer, words) >= SAME_ANSWER * len(passage.answer):
        return share
    return 0.0


def leaks(index: LatentIndex, texts: list[str | None]) -> list[list[dict]]:
    """The benchmark items that each text holds, with the share of the passage that recurs and its first word's place."""
    out: list[list[dict]] = [[] for _ in texts]
    lot: list[tuple[int, int, np.ndarray]] = []
    present = np.zeros(len(index.words) + 1, dtype=bool)

    def search() -> None:
        # Texts are laid end to end, each from a new block on, and searched at once.
        sizes = [-(-len(ids) // BLOCK_WORDS) for _, _, ids in lot]
        starts = np.cumsum([0, *sizes])
        row = np.full(starts[-1] * BLOCK_WORDS, len(index.words), dtype=np.int32)
        for begin, (_, _, ids) in zip(starts, lot):
            row[begin * BLOCK_WORDS : begin * BLOCK_WORDS + len(ids)] = ids

        def check(place: int, start: int, size: int, number: int, cosine: float | None = None) -> None:
            k = int(np.searchsorted(starts, place // BLOCK_WORDS, side="right")) - 1
            text, skipped, ids = lot[k]
            passage = index.passages[number]
            if any(x["item_id"] == passage.item for x in out[text]):
                return
            start -= int(starts[k]) * BLOCK_WORDS
            begin = max(0, start)
            words = ids[begin : start + size]
            share = same_passage(passage, words, present)
            if share:
                cosine = index.cosine(number, words) if cosine is None else cosine
                out[text].append({"item_id": passage.item, "same_words": share, "cosine": cosine, "word": skipped + begin})

        for block, blocks, number, cosine in candidates(index, row):
            check(block * BLOCK_WORDS, block * BLOCK_WORDS, (blocks + 1) * BLOCK_WORDS, number, cosine)
        for place, start, number in shared_runs(index, row):
            check(place, start, len(index.passages[number].words), number)
        lot.clear()

    held = 0
    for text, content in enumerate(texts):
        ids = word_ids(content, index.words)
        # Parts of a very long text overlap by more than a passage and its window.
        for start in range(0, max(1, len(ids)), WORDS_AT_ONCE):
            part = ids[start : start + WORDS_AT_ONCE + 2 * LONG_WINDOW * BLOCK_WORDS]
            lot.append((text, start, part))
            held += len(part)
            if held >= WORDS_AT_ONCE:
                search()
                held = 0
    search()
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", answer: str | None = None, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``docs`` with ``leaks``: an array of ``(item_id, same_words, cosine, word)``, empty for clean documents.

    ``benchmark`` has ``item_id``, ``text`` and, if named, an ``answer`` column; without one the last
    words of an item are its answer.  Every row of ``docs`` is kept.  Null and empty texts have
    no leaks, and so have all if the benchmark is empty; null and empty items are passed over.
    """
    key = benchmark.schema["item_id"].dataType
    kind = f"array<struct<item_id: {key.simpleString()}, same_words: double, cosine: double, word: long>>"
    arrow = pa.list_(pa.struct([("item_id", to_arrow_type(key)), ("same_words", pa.float64()), ("cosine", pa.float64()), ("word", pa.int64())]))
    items = benchmark.select("item_id", "text", (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer"))
    lots = -(-items.count() // items_at_once)
    found = docs.withColumn("leaks", F.array().cast(kind))
    for lot in range(lots):
        index = build_index(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(lots)) == lot), text)
        search = F.arrow_udf(_searcher(docs.sparkSession.sparkContext.broadcast(index), arrow), kind)
        found = found.withColumn("leaks", F.concat("leaks", search(F.col(text))))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", answer: str | None = None) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their columns unchanged."""
    found = find_leaks(docs.select(F.struct("*").alias("doc"), F.col(text).alias("text")), benchmark, "text", answer)
    return found.where(F.size("leaks") == 0).select("doc.*")


def _searcher(index: Broadcast, kind: pa.DataType) -> Callable[[pa.Array], pa.Array]:
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(leaks(index.value, texts.to_pylist()), type=kind)

    return search
