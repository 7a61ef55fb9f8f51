"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows up to which a counted table may be broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 50_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows; ``df`` must be cheap to count."""
    few = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if few else df


def training_row(doc_id: str = "doc_id") -> Column:
    """True for rows whose labels may be learned; the other third is held out."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 3 != 1


def even_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by the hash of ``key``, or all if it has no more."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.shiftrightunsigned(F.xxhash64(key), 2) <= int(share * (2**62 - 1)))


#: Ways in which the rows of one key are dealt out by ``salted_join``.
SALTS = 16


def salted_join(many: DataFrame, few: DataFrame, key: str, spread: str) -> DataFrame:
    """Inner join of ``many`` with ``few``, which has one row a key, when a key may hold much of ``many``.

    Rows of one key are dealt over several tasks by ``spread``, a column of ``many``.
    """
    dealt = few.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = many.withColumn("__salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    return salted.join(dealt, [key, "__salt"]).drop("__salt")
