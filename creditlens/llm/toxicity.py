"""Toxicity scores of documents whose wording may be disguised.

Disguised words are restored first (see ``deobfuscate``).  The restored words are then scored by
the terms that labelled toxic documents hold far more often than clean ones: whole words, word
beginnings, which also catch inflected forms, and beginnings that several words of a text share.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from creditlens.llm.deobfuscate import Restorer, letter_triples
from creditlens.llm.frames import even_sample
from creditlens.session import stage

#: Labelled documents that the terms are learned from, about; more are sampled evenly by id.
TRAINING_DOCS = 20_000
#: Nats by which a term's share of toxic documents must beat chance, beside the log of the terms tried.
MARGIN = 4.0
#: Times that a term must be commoner in toxic documents than in clean ones.
LEAST_LIFT = 20
BEGINNINGS = (4, 5, 6)
#: Different words of one text that share a beginning; a stem used again and again says more than one met by chance.
SHARED = (2, 3)
THRESHOLD = 0.7
#: Tokens whose reading a worker remembers.
REMEMBERED = 200_000
_COUNTS = pa.schema([("term", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())])


def terms_of(word: str) -> list[str]:
    """A restored word and its beginnings, marked by a hyphen."""
    return [word] * (len(word) > 2) + [f"{word[:n]}-" for n in BEGINNINGS if len(word) >= n]


def shared_beginnings(words: set[str]) -> set[str]:
    """Beginnings that several of a text's restored words share, marked by a hyphen and by how many at least."""
    counts = Counter(w[:n] for w in words for n in BEGINNINGS if len(w) >= n)
    return {f"{beginning}-{k}" for beginning, n in counts.items() if n >= SHARED[0] for k in SHARED if n >= k}


@dataclass
class ToxicityModel:
    """Weights of terms in nats, the log odds of a document without any, and the letter triples."""

    weights: dict[str, float]
    prior: float
    triples: np.ndarray


class _Readings(dict):
    """Token to the strongest term of its reading, or none; filled as tokens are met."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.weights, self.prior, self.restorer = model.weights, model.prior, Restorer(model.triples)
        self.stems = {t.split("-")[0] for t in self.weights if "-" in t and not t.endswith("-")}
        #: Words with such a stem, by token.
        self.stemmed: dict[str, str] = {}

    def strongest(self, word: str) -> str | None:
        return max((t for t in terms_of(word) if t in self.weights), key=self.weights.__getitem__, default=None)

    def __missing__(self, token: str) -> str | None:
        if len(self) >= REMEMBERED:
            self.clear()
            self.stemmed.clear()
        word = self.restorer.word(token)
        if any(word[:n] in self.stems for n in BEGINNINGS):
            self.stemmed[token] = word
        self[token] = term = self.strongest(word)
        return term

    def repeated(self, tokens: set[str]) -> Iterator[str]:
        """For each stem that several words share, the strongest term that says so."""
        terms = shared_beginnings({self.stemmed[t] for t in tokens & self.stemmed.keys()}) & self.weights.keys()
        for _, alike in groupby(sorted(terms), key=lambda t: t[: BEGINNINGS[0]]):
            yield max(alike, key=self.weights.__getitem__)

    def score(self, text: str | None) -> float:
        text = (text or "").lower()
        tokens = set(text.split())
        found = set(map(self.__getitem__, tokens))
        found.update(self.repeated(tokens))
        found.update(map(self.strongest, self.restorer.spaced(text)))
        found.discard(None)
        evidence = self.prior + sum(self.weights[t] for t in found)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, evidence))))


@F.pandas_udf(LongType())
def _sketch(texts: pd.Series) -> pd.Series:
    """The least hash of a text's five-word runs, which nearly all lightly edited copies share."""

    def least(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        return min(map(crc32, map(b" ".join, zip(*(words[i:] for i in range(5))))), default=crc32(b" ".join(words)))

    return texts.map(least).astype("int64") if len(texts) else pd.Series(dtype="int64")


def _without_leading_word(counts: DataFrame) -> DataFrame:
    """``counts`` with those of a beginning less those of its commonest word.

    A beginning has to be proven by other words, else ``lose-`` would be toxic for ``loser``'s sake.
    """
    begins = F.array(*[F.when(F.length("term") >= n, F.concat(F.substring("term", 1, n), F.lit("-"))) for n in BEGINNINGS])
    words = counts.where("term not like '%-%'").select(F.explode(F.array_compact(begins)).alias("term"), F.struct("toxic", "clean").alias("word"))
    leading = words.groupBy("term").agg(F.max("word").alias("word"))
    less = [(F.col(c) - F.coalesce(F.col(f"word.{c}"), F.lit(0))).alias(c) for c in ("clean", "toxic")]
    return counts.join(leading, "term", "left").select("term", *less)


def learn(docs: DataFrame, labels: DataFrame, triples: np.ndarray, label: str = "toxic", training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Learn the terms from ``docs`` joined to ``labels`` (``doc_id`` and a 0/1 column).

    Null labels are left out.  With no labelled documents, or only one class, no term is learned
    and every score is the same.  Of lightly edited copies one is learned from, else whatever a
    much copied toxic text holds would count as toxic.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("__label"))
    sample = even_sample(known, "doc_id", training_docs)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy(_sketch("text").alias("sketch"))
    texts = texts.agg(F.max(F.struct("__label", "text")).alias("one")).select("one.*")
    plain = ToxicityModel({}, 0.0, triples)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, words, held = Restorer(plain.triples), {}, (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["__label"].to_pylist()):
                text = (text or "").lower()
                found = restorer.spaced(text)
                for token in set(text.split()):
                    if len(words) >= REMEMBERED:
                        words.clear()
                    if token not in words:
                        words[token] = restorer.word(token)
                    found.add(words[token])
                shared = shared_beginnings(found)
                # Words of a stem that the text repeats say nothing about texts that hold one of them.
                single = (w for w in found if f"{w[: BEGINNINGS[0]]}-{SHARED[-1]}" not in shared)
                held[toxic].update({t for word in single for t in terms_of(word)} | shared | {""})
        terms = list(held[0].keys() | held[1].keys())
        yield pa.RecordBatch.from_pydict({"term": terms, "clean": [held[0][t] for t in terms], "toxic": [held[1][t] for t in terms]}, _COUNTS)

    counts = texts.mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = _without_leading_word(stage(counts, "toxicity"))
    total = counts.where("term = ''").first()
    if total is None or not total.clean or not total.toxic:
        return plain
    prior = total.toxic / (total.toxic + total.clean)
    # Words, beginnings and shared beginnings are tried apart: there are far fewer of the last, so less chance to mislead.
    kind = F.regexp_extract("term", "-.*$", 0)
    tried = dict(counts.where("clean + toxic > 2").groupBy(kind).count().collect())
    chances = F.create_map(*[F.lit(x) for kind, n in ({"": 1} | tried).items() for x in (kind, math.log(n))])
    n, hit = F.col("clean") + F.col("toxic"), F.col("toxic") / (F.col("clean") + F.col("toxic"))
    # Chernoff bound: nats against seeing this share of toxic documents by chance
    surprise = n * (hit * F.log(hit / prior) + F.when(hit < 1, (1 - hit) * F.log((1 - hit) / (1 - prior))).otherwise(0.0))
    weight = F.log((F.col("toxic") + 0.5) / (total.toxic + 1)) - F.log((F.col("clean") + 0.5) / (total.clean + 1))
    strong = (
        counts.where("term <> '' and toxic > 2")
        .where((hit > prior) & (surprise > chances[kind] + MARGIN))
        .select("term", weight.alias("weight"))
        .where(F.col("weight") > math.log(LEAST_LIFT))
        .collect()  # the labelled sample bounds their number
    )
    return ToxicityModel({r.term: r.weight for r in strong}, math.log(total.toxic / total.clean), triples)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; null and empty texts get the score of a text without any term."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        readings = _Readings(shared.value)
        for texts in batches:
            yield pd.Series([readings.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", scores(F.col(text)))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count letters over all ``docs``, learn terms from ``labels`` and score every document."""
    return score(docs, learn(docs, labels, letter_triples(docs)))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose toxicity stays below ``threshold``, with their columns unchanged."""
    held = docs.select(F.struct("*").alias("doc"), "doc_id", "text")
    return toxicity_scores(held, labels).where(F.col("toxicity") < threshold).select("doc.*")
