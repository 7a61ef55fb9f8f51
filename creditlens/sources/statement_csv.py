"""Statement lines from CSV files whose headers differ."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditlens.functions.arithmetic import nan_to_null
from creditlens.sources.tables import SCHEMAS

REQUIRED = ("ticker", "period", "account", "value")


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path`` by their header line."""
    try:
        lines = spark.read.option("pathGlobFilter", "*.csv").text(path)
    except AnalysisException as e:
        raise FileNotFoundError(f"no CSV file in {path}") from e
    first = lines.where("_metadata.file_block_start = 0").select("_metadata.file_path", "value", F.monotonically_increasing_id().alias("line"))
    files = first.groupBy("file_path").agg(F.min_by("value", "line").alias("header")).collect()
    found: dict[tuple[str, ...], list[str]] = {}
    for file, header in files:
        found.setdefault(tuple(next(csv.reader([header.lstrip("\ufeff")]))), []).append(file)
    return found


def read_statement_csv(spark: SparkSession, path: str) -> DataFrame:
    """All statement lines of a CSV file, or of the CSV files directly in a folder.

    Columns are matched by name; one that a file lacks is null in its rows.  Empty fields and NaN
    are null, and all other text stays as it is.  Raises ``FileNotFoundError`` without any CSV file,
    and ``ValueError`` naming every required column that no file has.
    """
    headers = _headers(spark, path)
    if not headers:
        raise FileNotFoundError(f"no CSV file with a header in {path}")
    missing = [c for c in REQUIRED if not any(c in h for h in headers)]
    if missing:
        raise ValueError(f"required columns missing in {path}: {', '.join(missing)}")
    schema = StructType.fromDDL(SCHEMAS["statement_lines"])

    def read(header: tuple[str, ...], files: list[str]) -> DataFrame:
        rows = spark.read.csv(sorted(files), header=True, multiLine=True, escape='"', schema=", ".join(f"`{c}` STRING" for c in header))
        text = lambda c: F.nullif(F.col(f"`{c}`"), F.lit("")) if c in header else F.lit(None)
        return rows.select(*[text(f.name).try_cast(f.dataType).alias(f.name) for f in schema])

    lines = reduce(DataFrame.unionByName, (read(h, f) for h, f in sorted(headers.items())))
    return lines.withColumn("value", nan_to_null("value"))
