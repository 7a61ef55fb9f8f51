"""Keyed tables on shared storage that are merged in place, one version folder per merge.

Without a transactional table format the merge writes a complete new version next to the
previous ones (``v=00000``, ``v=00001``, ...) and readers take the highest complete version,
so a failed merge never leaves a half-written table behind.  Versions are kept for audit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions under ``path``: those whose folder has the marker of a finished write."""
    markers = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/v=*/_SUCCESS")
    found = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(markers) or []
    return sorted(int(f.getPath().getParent().getName()[2:]) for f in found)


def read_current(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The latest complete version of a stored table, or None when there is none."""
    versions = _versions(spark, path)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path}/v={versions[-1]:05d}")


def merge_into(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> DataFrame:
    """Write ``merge(current, updates)`` as the next version and return it as read back."""
    versions = _versions(spark, path)
    current = read_current(spark, path)
    nxt = (versions[-1] + 1) if versions else 0
    merged = merge(current, updates)
    target = f"{path}/v={nxt:05d}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def keep_latest(keys: list[str], order: list[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge rule: union old and new rows, keep per key the row with the largest ``order``."""

    def merge(current: DataFrame | None, updates: DataFrame) -> DataFrame:
        rows = updates if current is None else current.unionByName(updates.select(*current.columns))
        cols = [c for c in rows.columns if c not in keys]
        best = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
        return best.select(*keys, *[F.col("_r." + c).alias(c) for c in cols])

    return merge


def has_version(spark: SparkSession, path: str, version: int) -> bool:
    return version in _versions(spark, path)


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame | None:
    """The latest complete version not newer than ``version`` (None when there is none)."""
    older = [v for v in _versions(spark, path) if v <= version]
    return spark.read.parquet(f"{path}/v={older[-1]:05d}") if older else None


def write_version(spark: SparkSession, path: str, version: int, df: DataFrame) -> None:
    df.write.mode("overwrite").parquet(f"{path}/v={version:05d}")
