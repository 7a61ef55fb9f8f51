"""The corpus operators applied, with production settings, to a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import decontaminate, lexical, nearest, packing, privacy, quality, resampling, secrets, sharding, simhash, token_files, tokens, toxicity
from creditlens.llm.frames import read, training_row
from creditlens.session import run_dir


def _joined(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _judged(docs: DataFrame, score: str, threshold: float) -> DataFrame:
    """The result of a learned classifier: whether the row was held out, its score and class."""
    return docs.select("doc_id", (~training_row()).alias("held_out"), F.col(score).alias("score"), (F.col(score) >= threshold).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and how much of it recurs."""
    found = decontaminate.find_leaks(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labelled ones."""
    labels = read(spark, tables_dir, "labels").where(training_row())
    return _judged(toxicity.toxicity_scores(read(spark, tables_dir, "documents").select("doc_id", "text"), labels), "toxicity", toxicity.THRESHOLD)


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the certain ones and all spans."""
    found = secrets.find_credentials(read(spark, tables_dir, "documents").select("doc_id", "text"))
    certain = F.filter("credentials", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *[_count(F.col("credentials"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_joined(certain), 256).alias("base_sha256"),
        _joined(F.col("credentials")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of them, and all spans with the words that give them away."""
    found = privacy.find_personal_data(read(spark, tables_dir, "documents"), keep=("doc_id",))
    return found.select(
        "doc_id",
        *[_count(F.col("personal"), kind).alias(f"n_{kind}") for kind in privacy.KINDS],
        F.sha2(_joined(F.col("personal")), 256).alias("base_sha256"),
        _joined(F.concat("personal", "telling")).alias("spans"),
    )


def context_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens that every context limit keeps of the corpus."""
    return tokens.context_totals(tokens.length_histogram(read(spark, tables_dir, "documents"), tokens.token_count("text")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    labels = read(spark, tables_dir, "labels").where(training_row())
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return _judged(quality.score(docs, quality.learn(docs, labels)), "quality", quality.THRESHOLD)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document goes when the corpus is packed into training sequences."""
    return packing.pack(read(spark, tables_dir, "documents").select("doc_id", tokens.token_count("text").alias("n_tokens")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, such that no shard's texts exceed the size limit."""
    docs = read(spark, tables_dir, "documents").select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"))
    return sharding.assign_shards(docs, "doc_id", F.col("n_bytes"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, the others with the largest inner products."""
    vectors = read(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), nearest.whole_components("embedding").alias("v"))
    return nearest.largest_products(vectors, vectors.where("id % 20 = 0"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles the benchmark, and which ones are drawn to resemble it as a collection."""
    return resampling.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as read back from the token files just written: its place, length and checksum."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(read(spark, tables_dir, "documents"), path)
    written = token_files.read_token_files(spark, path)
    return written.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that best match the words of each benchmark item."""
    return lexical.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
