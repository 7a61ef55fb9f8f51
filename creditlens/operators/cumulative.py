"""Running totals per key in a given order, without one window partition per hot key.

Rows are range-partitioned on (keys, order) and written, so that both passes over them see the
same partitions (a range shuffle planned twice samples its bounds twice).  Each partition sums its rows per key, a small
table of (partition, key) sums gives every partition the totals of the partitions before
it, and a window inside each partition adds its own running part.  A key holding a third of
all rows is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import stage


def running_totals(df: DataFrame, keys: list[str], order: list[str], values: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``<v>_cum`` = sum of v over rows of the same keys up to and including this row."""
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = stage(df.repartitionByRange(n_parts, *keys, *order).withColumn("_pid", F.spark_partition_id()), "totals")
    part = staged.groupBy("_pid", *keys).agg(*[F.sum(v).alias("_p_" + v) for v in values])
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part.select(
        "_pid", *keys, *[F.coalesce(F.sum("_p_" + v).over(before), F.lit(0)).alias("_o_" + v) for v in values]
    )
    inside = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = staged.join(offsets, ["_pid", *keys])
    return joined.withColumns({v + "_cum": F.col("_o_" + v) + F.sum(v).over(inside) for v in values}).drop(
        "_pid", *["_o_" + v for v in values]
    )
