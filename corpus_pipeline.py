"""Prepares a folder's documents for training: filter, deduplicate, decontaminate, sanitise, pack.

Each stage takes what its predecessor kept, as written to Parquet, and all but the last return the
columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import decontaminate, packing, privacy, simhash, tokens, toxicity
from creditlens.llm.frames import read, training_row
from creditlens.session import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; the labels of the full collection are learned from."""
    labels = read(spark, tables_dir, "labels").where(training_row())
    return toxicity.drop_toxic(docs, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return decontaminate.drop_leaks(docs, read(spark, tables_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal values and the words that give them away replaced."""
    return privacy.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document goes in the training sequences."""
    return packing.pack(docs.select("doc_id", tokens.token_count("text").alias("n_tokens")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = read(spark, tables_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), "corpus")
    return docs
