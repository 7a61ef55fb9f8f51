"""Rule-based distress labels on the statement panel and on vendor ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.accounts import DISTRESS_EVENT_TYPES, clean_ticker
from creditlens.functions.arithmetic import rule


def combined_rules(equity: str = "total_equity") -> list[tuple[str, F.Column]]:
    """The combined ratio rule as (name, predicate) pairs, in reporting order."""
    c = F.col
    return [
        ("negative_equity", rule(c(equity) < 0)),
        ("high_leverage", rule(c("debt_to_equity") > 5)),
        ("low_coverage", rule(c("interest_coverage") < 1.5)),
        ("losses", rule(c("roa") < -0.1)),
        ("illiquid", rule(c("current_ratio") < 0.5)),
    ]


def label_by_rules(df: DataFrame, rules: list[tuple[str, F.Column]], keys: list[str]) -> DataFrame:
    """``keys`` + ``target`` (1 when any rule holds) + ``reasons`` (names of true rules, in order)."""
    fired = F.filter(F.array(*[F.when(p, F.lit(name)) for name, p in rules]), lambda x: x.isNotNull())
    any_rule = F.lit(False)
    for _, p in rules:
        any_rule = any_rule | p
    return df.select(*keys, any_rule.cast("int").alias("target"), fired.alias("reasons"))


def yearly_net_income(panel: DataFrame) -> DataFrame:
    """(ticker, year, net_income) summed over the quarters with a value; empty years vanish, and so do periods
    that don't start with a year."""
    return (
        panel.where(F.col("net_income").isNotNull() & F.substring("period", 1, 4).try_cast("int").isNotNull())
        .groupBy("ticker", F.substring("period", 1, 4).try_cast("int").alias("year"))
        .agg(F.sum("net_income").alias("net_income"))
    )


def loss_runs(panel: DataFrame, min_years: int = 3) -> DataFrame:
    """Maximal runs of consecutive loss years (gaps-and-islands: year - row_number is constant
    inside a run of consecutive years)."""
    losses = yearly_net_income(panel).where(F.col("net_income") < 0)
    w = Window.partitionBy("ticker").orderBy("year")
    islands = losses.withColumn("_grp", F.col("year") - F.row_number().over(w))
    return (
        islands.groupBy("ticker", "_grp")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
        .withColumn("years", F.col("last_year") - F.col("first_year") + 1)
        .where(F.col("years") >= min_years)
        .select("ticker", "first_year", "last_year", F.col("years").cast("int").alias("years"))
    )


def qualifying_events(events: DataFrame) -> DataFrame:
    """(ticker, event_date) of the material events that count as distress."""
    known = events.where(F.lower(F.trim("event_type")).isin(DISTRESS_EVENT_TYPES))
    return known.select(clean_ticker("ticker").alias("ticker"), "event_date")


def event_target(panel: DataFrame, events: DataFrame, runs: DataFrame) -> DataFrame:
    """Per panel row: has_event (a qualifying material event inside the calendar quarter),
    negative_equity, loss_run (the year lies within a loss run) and the OR of the three."""
    quarter_events = (
        qualifying_events(events)
        .select(
            "ticker",
            F.concat(F.year("event_date").cast("string"), F.lit("Q"), F.quarter("event_date").cast("string")).alias("period"),
        )
        .distinct()
        .withColumn("has_event", F.lit(True))
    )
    years = runs.select("ticker", F.explode(F.sequence("first_year", "last_year")).alias("year")).distinct()
    labelled = (
        panel.select("ticker", "period", "total_equity")
        .withColumn("year", F.substring("period", 1, 4).try_cast("int"))
        .join(quarter_events, ["ticker", "period"], "left")
        .join(years.withColumn("loss_run", F.lit(True)), ["ticker", "year"], "left")
    )
    has_event = F.coalesce("has_event", F.lit(False))
    negative_equity = rule(F.col("total_equity") < 0)
    loss_run = F.coalesce("loss_run", F.lit(False))
    return labelled.select(
        "ticker",
        "period",
        has_event.alias("has_event"),
        negative_equity.alias("negative_equity"),
        loss_run.alias("loss_run"),
        (has_event | negative_equity | loss_run).cast("int").alias("target"),
    )


def target_distribution(labelled: DataFrame, target: str = "target") -> DataFrame:
    """Rows and share per target value present; the share of 1 is the distress rate."""
    counts = labelled.groupBy(F.col(target).cast("int").alias("target")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("target", "rows", (F.col("rows") / total).alias("share"))


VENDOR_METHODS = {
    "equity_negative": "negative_equity",
    "debt_ratio": "high_leverage",
    "combined": "multiple_factors",
}


def vendor_target(ratios: DataFrame, method: str = "combined", threshold: float = 5.0) -> DataFrame:
    """Target by one named rule; ``distress_reason`` is the rule's constant on every row."""
    c = F.col
    if method == "equity_negative":
        cond = rule(c("total_equity") < 0)
    elif method == "debt_ratio":
        cond = rule(c("debt_to_equity") > threshold)
    elif method == "combined":
        cond = F.lit(False)
        for _, p in combined_rules():
            cond = cond | p
    else:
        raise ValueError(f"unknown target method {method!r}")
    return ratios.withColumn("target", cond.cast("int")).withColumn("distress_reason", F.lit(VENDOR_METHODS[method]))
