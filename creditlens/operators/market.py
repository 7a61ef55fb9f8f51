"""Quarterly features of daily price bars, and returns of healthy against distressed companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.accounts import clean_ticker
from creditlens.functions.periods import quarter_name, quarter_number, quarter_of


def daily_closes(bars: DataFrame) -> DataFrame:
    """One row per ticker and day: ``close`` and ``volume`` of the bar with the largest id among those with a usable close."""
    usable = bars.where(F.col("trade_date").isNotNull() & ~F.isnan("close") & (F.col("close") > 0))
    latest = usable.groupBy(clean_ticker("ticker").alias("ticker"), "trade_date").agg(
        F.max_by(F.struct("close", "volume"), "bar_id").alias("bar")
    )
    return latest.select("ticker", "trade_date", quarter_of("trade_date").alias("quarter"), "bar.close", "bar.volume")


def quarter_features(days: DataFrame) -> DataFrame:
    """Trading days, return, volatility, drawdown and mean volume per ticker and quarter with bars.

    Daily changes and the quarter's return reach back to the ticker's previous bar, however long ago. Both daily
    windows want the rows in the same order, so each ticker's days are sorted once.
    """
    history = Window.partitionBy("ticker").orderBy("quarter", "trade_date")
    so_far = Window.partitionBy("ticker", "quarter").orderBy("trade_date")
    daily = days.withColumn("change", F.col("close") / F.lag("close").over(history) - 1).withColumn(
        "drawdown", 1 - F.col("close") / F.max("close").over(so_far)
    )
    quarters = daily.groupBy("ticker", "quarter").agg(
        F.count("*").alias("trading_days"),
        F.max_by("close", "trade_date").alias("last_close"),
        F.stddev_samp("change").alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
        F.avg("volume").alias("avg_volume"),
    )
    before = F.lag("last_close").over(Window.partitionBy("ticker").orderBy("quarter"))
    return quarters.withColumn("market_return", F.col("last_close") / before - 1)


def with_market_features(panel: DataFrame, bars: DataFrame) -> DataFrame:
    """Key of every panel row with the market features of its quarter; without bars 0 trading days and nulls."""
    keys = panel.select("ticker", "period", quarter_number().alias("quarter"))
    return keys.join(quarter_features(daily_closes(bars)), ["ticker", "quarter"], "left").select(
        "ticker", "period", F.coalesce("trading_days", F.lit(0)).alias("trading_days"),
        "market_return", "volatility", "max_drawdown", "avg_volume",
    )


def next_quarter_returns(bars: DataFrame) -> DataFrame:
    """``(ticker, quarter, next_return)``: from a quarter's last close to that of the quarter right after it."""
    closes = daily_closes(bars).groupBy("ticker", "quarter").agg(F.max_by("close", "trade_date").alias("close"))
    following = Window.partitionBy("ticker").orderBy("quarter").rangeBetween(1, 1)
    returns = closes.withColumn("next_return", F.max("close").over(following) / F.col("close") - 1)
    return returns.where("next_return is not null").select("ticker", "quarter", "next_return")


def returns_by_label(returns: DataFrame, versions: DataFrame) -> DataFrame:
    """Mean and cumulative return per quarter of the companies known then as healthy, and as distressed.

    ``versions`` has ``ticker``, ``quarter`` (of the statement), ``known`` (the quarter since which it reads so) and
    ``target``. A company counts by its latest statement not after the quarter, as it read at that quarter's end. That is a
    running maximum over the company's few versions and quarters.
    """
    state = F.struct("quarter", "known", "target")
    news = versions.select("ticker", F.greatest("quarter", "known").alias("at"), state.alias("state"))
    timeline = news.unionByName(returns.select("ticker", F.col("quarter").alias("at"), "next_return"), allowMissingColumns=True)
    until_now = Window.partitionBy("ticker").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    held = timeline.withColumn("state", F.max("state").over(until_now)).where("next_return is not null and state is not null")
    groups = held.groupBy("at", F.col("state.target").alias("distressed")).agg(
        F.count("*").alias("companies"), F.avg("next_return").alias("mean_return")
    )
    growth = F.product(1 + F.col("mean_return")).over(Window.partitionBy("distressed").orderBy("at"))  # one row a quarter
    return groups.select(
        quarter_name("at").alias("quarter"), "distressed", "companies", "mean_return", (growth - 1).alias("cumulative_return")
    )
