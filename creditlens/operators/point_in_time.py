"""The statement panel as it read at the end of each quarter, without rebuilding it for every quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.accounts import PANEL_ACCOUNTS
from creditlens.functions.periods import quarter_of
from creditlens.operators.panel import KEY, canonical_lines


def panel_versions(lines: DataFrame) -> DataFrame:
    """Panel rows with ``known``, the quarter from whose end on they read so: one version per quarter with new lines.

    Each cell is the first value in ``line_id`` order among the lines loaded until then, so lines loaded later never change
    an earlier version. Lines are reduced to one row per company-quarter and loading quarter before the running minimum.
    """
    valued = canonical_lines(lines, ["loaded_at"]).where("value is not null and loaded_at is not null")
    first = [
        F.min(F.when(F.col("account") == a, F.struct("line_id", "value"))).alias(a) for a in PANEL_ACCOUNTS
    ]
    loaded = valued.groupBy(*KEY, quarter_of("loaded_at").alias("known")).agg(*first)
    until_then = Window.partitionBy(*KEY).orderBy("known")
    return loaded.select(*KEY, "known", *[F.min(a).over(until_then)["value"].alias(a) for a in PANEL_ACCOUNTS])


def until_next(states: DataFrame, keys: list[str], since: str = "known") -> DataFrame:
    """States with ``until``, the quarter in which the key's next state begins; null for the last one."""
    return states.withColumn("until", F.lead(since).over(Window.partitionBy(*keys).orderBy(since)))


def holds_at(quarter: F.Column, since: F.Column, until: F.Column) -> F.Column:
    """Whether a state from ``until_next`` holds at the end of a quarter."""
    return (since <= quarter) & (until.isNull() | (quarter < until))
