"""Market-data vendor statement facts (long form) -> per-date statement panel and ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.accounts import VENDOR_COLUMNS, vendor_standard_name
from creditlens.functions.arithmetic import safe_divide

VENDOR_KEY = ["ticker", "as_of"]
INCOME = "income_stmt"
BALANCE = "balance_sheet"


def statement_panel(facts: DataFrame, require_income: bool = True) -> DataFrame:
    """One row per (ticker, as_of) with a balance-sheet fact (and, when ``require_income``,
    an income-statement fact); one column per standard field.

    A field reported in both statements takes the income-statement value, even when NULL;
    a field reported twice in one statement takes the later fact.
    """
    rows = facts.where(F.col("statement").isin(BALANCE, INCOME)).withColumn("_std", vendor_standard_name("field"))
    order = F.struct((F.col("statement") == INCOME).cast("int"), F.col("fact_id"))
    cells = [F.max_by(F.col("value"), F.when(F.col("_std") == c, order)).alias(c) for c in VENDOR_COLUMNS]
    panel = rows.groupBy(*VENDOR_KEY).agg(
        F.max((F.col("statement") == BALANCE).cast("int")).alias("_bs"),
        F.max((F.col("statement") == INCOME).cast("int")).alias("_is"),
        *cells,
    )
    keep = F.col("_bs") == 1
    if require_income:
        keep = keep & (F.col("_is") == 1)
    return panel.where(keep).select(*VENDOR_KEY, *VENDOR_COLUMNS)


def vendor_ratios(panel: DataFrame) -> DataFrame:
    """The vendor variant of the ratio set: missing inventory counts as 0, coverage uses EBIT
    or else operating income over the absolute interest (missing interest -> no coverage),
    debt-to-assets is not capped; raw totals are kept."""
    c = F.col
    return panel.where(c("current_assets").isNotNull()).select(
        *VENDOR_KEY,
        safe_divide(c("current_assets"), c("current_liabilities")).alias("current_ratio"),
        safe_divide(c("current_assets") - F.coalesce(c("inventory"), F.lit(0.0)), c("current_liabilities")).alias(
            "quick_ratio"
        ),
        safe_divide(c("cash"), c("current_liabilities")).alias("cash_ratio"),
        safe_divide(c("total_liabilities"), c("total_equity")).alias("debt_to_equity"),
        safe_divide(c("total_liabilities"), c("total_assets")).alias("debt_to_assets"),
        safe_divide(F.coalesce(c("ebit"), c("operating_income")), F.abs(F.coalesce(c("interest_expense"), F.lit(0.0)))).alias(
            "interest_coverage"
        ),
        safe_divide(c("net_income"), c("total_assets")).alias("roa"),
        safe_divide(c("net_income"), c("total_equity")).alias("roe"),
        safe_divide(c("operating_income"), c("revenue")).alias("operating_margin"),
        safe_divide(c("revenue"), c("total_assets")).alias("asset_turnover"),
        "total_assets",
        "total_liabilities",
        "total_equity",
        "revenue",
        "net_income",
    )


def non_empty_statements(facts: DataFrame) -> DataFrame:
    """Facts whose (ticker, statement) has at least one non-null value."""
    filled = facts.groupBy("ticker", "statement").agg(F.count("value").alias("_n")).where(F.col("_n") > 0)
    return facts.join(filled.select("ticker", "statement"), ["ticker", "statement"], "left_semi")
