"""Jobs over the statement feed: load, panel, ratios, clipping, features, checks, labels.

Every job takes a SparkSession and the folder holding the raw tables and returns a
DataFrame.  Jobs that must leave a table behind write it under a fresh run folder on the
shared storage (see ``creditlens.session``) and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.accounts import PANEL_ACCOUNTS, clean_ticker
from creditlens.functions.periods import quarter_number
from creditlens.operators import coverage, describe, dollars, episodes, labels, market, onset, panel, point_in_time, restatements, temporal
from creditlens.operators.panel import KEY, RATIOS
from creditlens.session import run_dir, stage
from creditlens.sources import macro
from creditlens.sources.statements import LINE_COLUMNS, split_lines, write_table
from creditlens.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "statement_lines")


def statement_lines_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the statement feed: quarantine rows with null keys, malformed periods or blank
    accounts (with the reason), collapse re-delivered copies to one row per line_id, and
    write both tables.  Returns the cleaned lines as written."""
    out = out_dir or run_dir(spark, "statement_lines_load")
    clean, quarantine = split_lines(lines(spark, tables_dir))
    write_table(clean, f"{out}/clean")
    write_table(quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean").select(*LINE_COLUMNS)


def company_period_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per company and quarter, one column per canonical account (first non-null
    value in feed order)."""
    return panel.pivot_panel(lines(spark, tables_dir)).select(*KEY, *PANEL_ACCOUNTS)


def financial_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten liquidity, leverage, profitability and efficiency ratios per company-quarter."""
    return panel.compute_ratios(panel.pivot_panel(lines(spark, tables_dir)))


def written_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel's accounts, written once for jobs that need them several times: the pivot shuffles the whole feed."""
    return stage(panel.pivot_panel(lines(spark, tables_dir)), "panel_accounts")


def winsorized_ratios(
    spark: SparkSession, tables_dir: str, method: str = "exact", accounts: DataFrame | None = None
) -> DataFrame:
    """Ratios clipped to their own 1st/99th percentiles over the whole panel (``accounts``, if it is written already)."""
    accounts = accounts or written_accounts(spark, tables_dir)
    return describe.winsorize(panel.compute_ratios(accounts), RATIOS, method=method)


def approximate_winsorized_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``winsorized_ratios`` with approximate percentile bounds, for very large panels."""
    return winsorized_ratios(spark, tables_dir, method="approx")


def ratio_temporal_features(spark: SparkSession, tables_dir: str, window: int = 4) -> DataFrame:
    """Winsorized ratios plus momentum, rolling trend and rolling volatility per company."""
    return temporal.add_temporal_features(winsorized_ratios(spark, tables_dir), RATIOS, window=window)


def with_sector(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    companies = read_table(spark, tables_dir, "companies").select(
        clean_ticker("ticker").alias("ticker"), "sector"
    )
    return rows.join(companies, "ticker", "left")


def sector_relative_ratios(spark: SparkSession, tables_dir: str, mode: str = "difference") -> DataFrame:
    """Each winsorized ratio minus the median of its sector in the same quarter."""
    rows = with_sector(spark, tables_dir, winsorized_ratios(spark, tables_dir))
    rel = describe.sector_relative(rows, RATIOS, ["sector", "period"], mode=mode)
    return rel.select(*KEY, "sector", *[r + "_sector_relative" for r in RATIOS])


def ratio_statistics(spark: SparkSession, tables_dir: str, method: str = "exact") -> DataFrame:
    """Counts, moments, quartiles and outlier counts of every ratio before clipping."""
    return describe.ratio_statistics(financial_ratios(spark, tables_dir), RATIOS, method=method)


def approximate_ratio_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``ratio_statistics`` with approximate quartiles for very large panels."""
    return ratio_statistics(spark, tables_dir, method="approx")


def ratio_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-share and typical-range report per winsorized ratio."""
    return describe.ratio_validation(winsorized_ratios(spark, tables_dir))


def feature_panel(spark: SparkSession, tables_dir: str, window: int = 4, accounts: DataFrame | None = None) -> DataFrame:
    """The full feature table: panel, ratios, whole-panel clipping, temporal features and
    sector-relative measures (one row per company-quarter)."""
    clipped = winsorized_ratios(spark, tables_dir, accounts=accounts)
    feats = temporal.add_temporal_features(clipped, RATIOS, window=window)
    rows = with_sector(spark, tables_dir, feats)
    full = describe.sector_relative(rows, RATIOS, ["sector", "period"])
    extra = [c for c in full.columns if c not in KEY and c != "sector"]
    return full.select(*KEY, "sector", *extra)


def feature_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None, window: int = 4) -> DataFrame:
    """``feature_panel`` written as parquet; returns the written table."""
    out = out_dir or run_dir(spark, "feature_build")
    write_table(feature_panel(spark, tables_dir, window), out)
    return spark.read.parquet(out)


def panel_distress_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined ratio rule per company-quarter with the names of the rules that fired."""
    p = panel.pivot_panel(lines(spark, tables_dir))
    ratios = panel.compute_ratios(p, keep=["total_equity"])
    return labels.label_by_rules(ratios, labels.combined_rules(), KEY)


def consecutive_loss_years(spark: SparkSession, tables_dir: str, min_years: int = 3) -> DataFrame:
    """Runs of at least three consecutive calendar years with negative summed net income."""
    return labels.loss_runs(panel.pivot_panel(lines(spark, tables_dir)), min_years)


def event_based_target(spark: SparkSession, tables_dir: str, accounts: DataFrame | None = None) -> DataFrame:
    """Distress label from material events, negative equity or a run of loss years."""
    p = accounts or panel.pivot_panel(lines(spark, tables_dir))
    events = read_table(spark, tables_dir, "credit_events")
    return labels.event_target(p, events, labels.loss_runs(p))


def target_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per class of the event-based target."""
    return labels.target_distribution(event_based_target(spark, tables_dir))


def sector_distress_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector and quarter: companies in the panel, how many carry the event-based distress
    label and their share, for watching a portfolio's distress rate by industry over time.

    Company-quarters are first reduced to one row per (sector, quarter, company), so the
    counts are plain sums that aggregate partially before the shuffle; a sector holding most
    companies is still summed map-side.  Companies missing from the company table fall in the
    NULL sector.
    """
    target = event_based_target(spark, tables_dir).select(*KEY, "target")
    per_company = with_sector(spark, tables_dir, target).groupBy("sector", "period", "ticker").agg(
        F.max("target").alias("distressed")
    )
    return (
        per_company.groupBy("sector", "period")
        .agg(F.count(F.lit(1)).alias("companies"), F.sum("distressed").cast("bigint").alias("distressed"))
        .withColumn("distress_rate", F.col("distressed") / F.col("companies"))
    )


def statement_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company, the required accounts that never occur in its lines."""
    return coverage.missing_required_accounts(lines(spark, tables_dir))


def balance_equation_check(spark: SparkSession, tables_dir: str, tol: float = 0.01) -> DataFrame:
    """Company-quarters whose assets differ from liabilities plus equity, or negative revenue."""
    return coverage.balance_check(panel.pivot_panel(lines(spark, tables_dir)), tol)


def fetch_gap_report(spark: SparkSession, tables_dir: str, first_year: int = 2012, last_year: int = 2025) -> DataFrame:
    """Company-quarters of the request grid with no statement line."""
    grid = coverage.request_grid(read_table(spark, tables_dir, "companies"), first_year, last_year)
    return coverage.grid_gaps(grid, lines(spark, tables_dir))


def resume_pending_pairs(
    spark: SparkSession, tables_dir: str, first_year: int = 2012, last_year: int = 2025
) -> DataFrame:
    """Company-quarters still to download after a stop, from the stored fetch log."""
    grid = coverage.request_grid(read_table(spark, tables_dir, "companies"), first_year, last_year)
    return coverage.pending_pairs(grid, read_table(spark, tables_dir, "fetch_log"))




def distress_onset_target(spark: SparkSession, tables_dir: str, horizon: int = onset.HORIZON) -> DataFrame:
    """For each healthy company-quarter, whether distress follows within the next quarters, or is still open."""
    target = stage(event_based_target(spark, tables_dir), "labelled")  # read for the rows and for the latest quarter
    return onset.distress_onset(target, read_table(spark, tables_dir, "credit_events"), horizon)


def usd_company_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main balance and income values of every company-quarter in dollars at the official rate."""
    days = macro.latest_per_day(read_table(spark, tables_dir, "macro_series"), ["usd_oficial"])
    return dollars.in_dollars(company_period_panel(spark, tables_dir), days)


def statement_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement values that were restated after they were first reported."""
    return restatements.restated_values(lines(spark, tables_dir))


def distress_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's spells of distress, with causes, length, recovery and whether it is a relapse."""
    return episodes.distress_episodes(event_based_target(spark, tables_dir))


def market_panel_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market return, volatility, drawdown and trading volume of every company-quarter."""
    p = panel.pivot_panel(lines(spark, tables_dir))
    return market.with_market_features(p, read_table(spark, tables_dir, "price_bars"))


def distress_factor_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-quarter returns of healthy and of distressed companies, judged by what was known in each quarter."""
    versions = point_in_time.panel_versions(lines(spark, tables_dir)).withColumn("quarter", quarter_number())
    ratios = panel.compute_ratios(versions.where("quarter is not null"), keep=["quarter", "known", "total_equity"])
    judged = labels.label_by_rules(ratios, labels.combined_rules(), ["ticker", "quarter", "known"])
    returns = market.next_quarter_returns(read_table(spark, tables_dir, "price_bars"))
    return market.returns_by_label(returns, judged)
