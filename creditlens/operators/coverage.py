"""Data-coverage checks: missing required accounts, balance equation, request grid gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.accounts import REQUIRED_ACCOUNTS, clean_ticker, required_account
from creditlens.functions.arithmetic import rule


def missing_required_accounts(lines: DataFrame) -> DataFrame:
    """(ticker, missing_account) for each required account a ticker never reports.

    The expected set is every ticker with a usable line times the ten required accounts (a
    literal list, broadcast-sized by construction); present pairs are anti-joined away.
    """
    usable = lines.where(F.col("ticker").isNotNull() & F.col("account").isNotNull()).select(
        clean_ticker("ticker").alias("ticker"), required_account("account").alias("missing_account")
    )
    tickers = usable.select("ticker").distinct()
    required = F.array(*[F.lit(a) for a in REQUIRED_ACCOUNTS])
    expected = tickers.select("ticker", F.explode(required).alias("missing_account"))
    present = usable.where(F.col("missing_account").isNotNull()).distinct()
    return expected.join(present, ["ticker", "missing_account"], "left_anti")


def balance_check(panel: DataFrame, tol: float = 0.01) -> DataFrame:
    """Panel rows failing the balance equation (beyond ``tol`` of assets) or with negative revenue."""
    gap = F.col("total_assets") - (F.col("total_liabilities") + F.col("total_equity"))
    unbalanced = rule(F.abs(gap) > F.lit(tol) * F.abs(F.col("total_assets")))
    negative_revenue = rule(F.col("revenue") < 0)
    return (
        panel.select(
            "ticker",
            "period",
            gap.alias("balance_gap"),
            unbalanced.alias("unbalanced"),
            negative_revenue.alias("negative_revenue"),
        )
        .where(F.col("unbalanced") | F.col("negative_revenue"))
    )


def request_grid(companies: DataFrame, first_year: int = 2012, last_year: int = 2025) -> DataFrame:
    """Every company ticker times every quarter of the years (a generated, bounded array)."""
    periods = F.transform(
        F.sequence(F.lit(first_year * 4), F.lit(last_year * 4 + 3)),
        lambda i: F.concat(F.floor(i / 4).cast("string"), F.lit("Q"), ((i % 4) + 1).cast("string")),
    )
    return (
        companies.select(clean_ticker("ticker").alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .distinct()
        .select("ticker", F.explode(periods).alias("period"))
    )


def grid_gaps(grid: DataFrame, lines: DataFrame) -> DataFrame:
    """Grid pairs without any statement line (whatever its value)."""
    seen = lines.select(clean_ticker("ticker").alias("ticker"), "period").where(
        F.col("ticker").isNotNull() & F.col("period").isNotNull()
    )
    return grid.join(seen, ["ticker", "period"], "left_anti")


def pending_pairs(grid: DataFrame, attempts: DataFrame, done_status: tuple[str, ...] = ("ok", "no_data")) -> DataFrame:
    """Grid pairs not yet fetched successfully, with attempt count and latest status."""
    log = attempts.select(
        clean_ticker("ticker").alias("ticker"), "period", "status", "attempted_at", "attempt_id"
    )
    summary = log.groupBy("ticker", "period").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("attempted_at", "attempt_id")).alias("last_status"),
        F.max(F.col("status").isin(*done_status).cast("int")).alias("_done"),
    )
    return (
        grid.join(summary, ["ticker", "period"], "left")
        .where(F.coalesce(F.col("_done"), F.lit(0)) == 0)
        .select("ticker", "period", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_status")
    )

