"""Restates a company panel in dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import nan_to_null, safe_divide
from creditlens.functions.periods import quarter_number, quarter_of

STOCKS = ["total_assets", "total_liabilities", "total_equity"]
FLOWS = ["revenue", "net_income"]


#: All quarters that ``YYYYQn`` can name.
QUARTERS = 40_000


def quarter_rates(days: DataFrame) -> DataFrame:
    """``end_rate`` and ``avg_rate`` of every quarter, from daily rates ``(fecha, valor)``.

    ``end_rate`` is that of the last day up to the quarter's end, however long ago.
    """
    usable = days.select("fecha", nan_to_null("valor").alias("valor")).where("valor > 0")
    known = usable.groupBy(quarter_of("fecha").alias("quarter")).agg(F.max_by("valor", "fecha").alias("last"), F.avg("valor").alias("avg_rate"))
    past = Window.orderBy("quarter")
    quarters = days.sparkSession.range(QUARTERS).select(F.col("id").cast("int").alias("quarter"))
    carried = quarters.join(known, "quarter", "left")
    return carried.select("quarter", F.last("last", ignorenulls=True).over(past).alias("end_rate"), "avg_rate")


def in_dollars(panel: DataFrame, days: DataFrame) -> DataFrame:
    """``panel`` with balances at the quarter's last rate, income at its mean rate, and revenue growth over a year.

    A missing value or rate gives null, and so does everything of a malformed period.
    """
    rows = panel.withColumn("quarter", quarter_number())
    dollars = rows.join(F.broadcast(quarter_rates(days)), "quarter", "left").select(
        "ticker", "period", "quarter", "end_rate", "avg_rate",
        *[safe_divide(c, "end_rate").alias(f"{c}_usd") for c in STOCKS],
        *[safe_divide(c, "avg_rate").alias(f"{c}_usd") for c in FLOWS],
    )
    # Exactly four quarters back; rows of malformed periods share the null quarter and have no value.
    year_ago = Window.partitionBy("ticker").orderBy("quarter").rangeBetween(-4, -4)
    growth = safe_divide("revenue_usd", F.max("revenue_usd").over(year_ago)) - 1
    return dollars.withColumn("revenue_growth_usd", growth).drop("quarter")
