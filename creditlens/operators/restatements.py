"""Finds statement values that were changed after they were first reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import safe_divide
from creditlens.operators.panel import canonical_lines


def restated_values(lines: DataFrame) -> DataFrame:
    """First and last value of every (ticker, period, account) with at least two different values.

    Lines count in the order of ``loaded_at``, then ``line_id``.  ``restated_at`` is when a value other than the
    first one arrived; a value that was changed back is listed too, with a change of 0.  First lines are found for each
    value before they are compared, so copies of a line, however many, change nothing and are merged before the shuffle.
    """
    key = ["ticker", "period", "account"]
    order = F.struct("loaded_at", "line_id")
    valued = canonical_lines(lines, keep=["loaded_at"]).where("value is not null").withColumn("value", F.col("value") + F.lit(0.0))  # -0.0 is 0.0
    by_value = valued.groupBy(*key, "value").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    by_value = by_value.withColumn("place", F.row_number().over(Window.partitionBy(*key).orderBy("first")))
    versions = by_value.groupBy(*key).agg(
        F.min_by("value", "first").alias("first_value"),
        F.max_by("value", "last").alias("last_value"),
        F.count("*").alias("versions"),
        F.max(F.when(F.col("place") == 2, F.col("first.loaded_at"))).alias("restated_at"),
    )
    change = safe_divide(F.col("last_value") - F.col("first_value"), F.abs("first_value"))
    return versions.where("versions > 1").withColumn("change", change)
