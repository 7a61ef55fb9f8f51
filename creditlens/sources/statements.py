"""Statement feed loading: key cleaning, quarantine of bad rows, de-duplication, sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.accounts import clean_ticker
from creditlens.functions.arithmetic import nan_to_null

PERIOD_PATTERN = r"^[0-9]{4}Q[1-4]$"
LINE_COLUMNS = ["line_id", "ticker", "period", "statement_type", "account", "value", "source", "loaded_at"]


def quarantine_reason(lines: DataFrame) -> F.Column:
    """Why a raw line is unusable (NULL when it is good): null_key, bad_period, blank_account."""
    return (
        F.when(F.col("ticker").isNull() | F.col("period").isNull() | F.col("account").isNull(), F.lit("null_key"))
        .when(~F.col("period").rlike(PERIOD_PATTERN), F.lit("bad_period"))
        .when(F.trim(F.col("account")) == "", F.lit("blank_account"))
    )


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine).

    clean: one row per distinct ``line_id`` among good rows (whole re-deliveries collapse),
    ticker trimmed and upper-cased, account trimmed (inner blanks kept), NaN values as NULL.
    quarantine: the raw bad rows with a ``reason`` column.
    """
    tagged = lines.withColumn("reason", quarantine_reason(lines))
    clean = (
        tagged.where(F.col("reason").isNull())
        .select(
            "line_id",
            clean_ticker("ticker").alias("ticker"),
            "period",
            "statement_type",
            F.trim("account").alias("account"),
            nan_to_null("value").alias("value"),
            "source",
            "loaded_at",
        )
        .dropDuplicates(["line_id"])
    )
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        # By default Spark strips the blanks around a text.
        writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    else:
        writer.format(fmt).save(path)
