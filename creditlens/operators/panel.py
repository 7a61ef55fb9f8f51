"""Company-by-quarter panel: long statement lines -> wide accounts -> ten ratios.

The pivot is a single hash aggregation on (ticker, period) with one conditional ``min_by``
per account.  ``min_by`` is partially aggregated on the map side, so a ticker that floods
the feed (re-fetched lines) is collapsed to one row per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.accounts import PANEL_ACCOUNTS, canonical_account, clean_ticker
from creditlens.functions.arithmetic import clip, nan_to_null, safe_divide

KEY = ["ticker", "period"]
RATIOS: list[str] = [
    "current_ratio",
    "quick_ratio",
    "cash_ratio",
    "debt_to_equity",
    "debt_to_assets",
    "interest_coverage",
    "roa",
    "roe",
    "operating_margin",
    "asset_turnover",
]


def canonical_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines with usable keys: ticker trimmed and upper-cased, account mapped, NaN as NULL.

    Keeps ``line_id``, the canonical ``account`` and the columns named in ``keep``; drops lines whose ticker, period or
    account is NULL and lines whose account is not a panel account.
    """
    return (
        lines.select(
            "line_id",
            clean_ticker("ticker").alias("ticker"),
            F.col("period"),
            canonical_account("account").alias("account"),
            nan_to_null("value").alias("value"),
            *(keep or []),
        )
        .where(F.col("ticker").isNotNull() & F.col("period").isNotNull() & F.col("account").isNotNull())
    )


def pivot_panel(lines: DataFrame, accounts: list[str] | None = None) -> DataFrame:
    """One row per (ticker, period) with at least one value; each cell is the first non-null
    value of that account in ``line_id`` order (NULL when the account never has a value)."""
    accounts = accounts or PANEL_ACCOUNTS
    valued = canonical_lines(lines).where(F.col("value").isNotNull())
    cells = [
        F.min_by(F.col("value"), F.when(F.col("account") == a, F.col("line_id"))).alias(a) for a in accounts
    ]
    return valued.groupBy(*KEY).agg(*cells)


def ratio_columns(panel: DataFrame) -> dict[str, F.Column]:
    """The ten ratios as expressions over panel columns (NULL or 0 denominators give NULL)."""
    c = F.col
    debt_to_assets = safe_divide(c("total_liabilities"), c("total_assets"))
    return {
        "current_ratio": safe_divide(c("current_assets"), c("current_liabilities")),
        "quick_ratio": safe_divide(c("current_assets") - c("inventory"), c("current_liabilities")),
        "cash_ratio": safe_divide(c("cash_and_equivalents"), c("current_liabilities")),
        "debt_to_equity": safe_divide(c("total_liabilities"), c("total_equity")),
        "debt_to_assets": clip(debt_to_assets, None, 1.0),
        "interest_coverage": safe_divide(
            F.coalesce(c("ebit"), c("ebitda"), c("operating_income")), c("interest_expense")
        ),
        "roa": safe_divide(c("net_income"), c("total_assets")),
        "roe": safe_divide(c("net_income"), c("total_equity")),
        "operating_margin": safe_divide(c("operating_income"), c("revenue")),
        "asset_turnover": safe_divide(c("revenue"), c("total_assets")),
    }


def compute_ratios(panel: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Key, optional extra panel columns and the ten ratios; one row per panel row."""
    exprs = ratio_columns(panel)
    return panel.select(*KEY, *(keep or []), *[exprs[r].alias(r) for r in RATIOS])
