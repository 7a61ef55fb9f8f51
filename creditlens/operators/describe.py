"""Whole-panel clipping, sector-relative measures, descriptive statistics and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import clip
from creditlens.operators.quantiles import column_quantiles, exact_quantiles, grouped_quantiles, unpivot_values

# Typical ranges (lo, hi) of the ten ratios used by the validation report.
TYPICAL_RANGES: dict[str, tuple[float, float]] = {
    "current_ratio": (0.5, 3.0),
    "quick_ratio": (0.3, 2.5),
    "cash_ratio": (0.05, 1.5),
    "debt_to_equity": (0.0, 5.0),
    "debt_to_assets": (0.1, 0.8),
    "interest_coverage": (0.5, 20.0),
    "roa": (-0.5, 0.2),
    "roe": (-1.0, 0.5),
    "operating_margin": (-0.5, 0.3),
    "asset_turnover": (0.1, 2.0),
}


def apply_bounds(df: DataFrame, bounds: dict[str, list[float | None]]) -> DataFrame:
    """Clip each column in ``bounds`` to its [lo, hi]; NULL stays NULL; other columns pass."""
    return df.withColumns({c: clip(c, lo, hi) for c, (lo, hi) in bounds.items()})


def winsorize(
    df: DataFrame, cols: list[str], limits: tuple[float, float] = (0.01, 0.99), method: str = "exact"
) -> DataFrame:
    """Clip every column to its own quantile bounds over the whole frame.

    ``method='exact'`` interpolates between order statistics; ``'approx'`` uses
    ``percentile_approx`` with rank error below 1e-4 for panels too large to rank.
    """
    return apply_bounds(df, column_quantiles(df, cols, list(limits), method=method))


def sector_relative(
    rows: DataFrame, cols: list[str], group: list[str], mode: str = "difference"
) -> DataFrame:
    """``<x>_sector_relative`` = x - median of x over the same ``group`` (e.g. sector, period).

    Medians are exact (ranked, see ``quantiles``) and joined back on the group key; rows whose
    group has a NULL member keep NULL measures.  ``mode='ratio'`` divides instead.
    """
    medians = grouped_quantiles(rows.where(F.col(group[0]).isNotNull()), group, cols, {"median": 0.5})
    wide = medians.groupBy(*group).agg(
        *[F.max(F.when(F.col("ratio") == c, F.col("median"))).alias("_m_" + c) for c in cols]
    )
    joined = rows.join(wide, group, "left")
    measures = {}
    for c in cols:
        m = F.col("_m_" + c)
        measures[c + "_sector_relative"] = (
            F.col(c) - m if mode == "difference" else F.try_divide(F.col(c), m)
        )
    return joined.withColumns(measures).drop(*["_m_" + c for c in cols])


def ratio_statistics(df: DataFrame, cols: list[str], method: str = "exact", accuracy: int = 10000) -> DataFrame:
    """One row per column: count, missing, mean, std (sample), min, p25, p50, p75, max, outliers.

    Outliers are values strictly below the 0.01 or above the 0.99 quantile.  With
    ``method='approx'`` the quantiles (and the outlier bounds) come from
    ``percentile_approx``; counts, extremes and moments stay exact.
    """
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "ratio string")
    total = F.lit(1)
    long = unpivot_values(df, [], cols)
    moments = long.groupBy("ratio").agg(
        F.count(total).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    probs = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    if method == "exact":
        quant = exact_quantiles(long, ["ratio"], probs).drop("n")
    else:
        quant = long.groupBy("ratio").agg(
            F.percentile_approx("value", list(probs.values()), accuracy).alias("_qs")
        )
        quant = quant.select("ratio", *[F.col("_qs")[i].alias(n) for i, n in enumerate(probs)])
    outliers = (
        long.join(quant.select("ratio", "p01", "p99"), "ratio")
        .groupBy("ratio")
        .agg(F.count(F.when((F.col("value") < F.col("p01")) | (F.col("value") > F.col("p99")), 1)).alias("outliers"))
    )
    n_rows = df.count()
    return (
        names.join(moments, "ratio", "left")
        .join(quant, "ratio", "left")
        .join(outliers, "ratio", "left")
        .select(
            "ratio",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            (F.lit(n_rows) - F.coalesce("count", F.lit(0))).cast("bigint").alias("missing"),
            "mean",
            "std",
            "min",
            "p25",
            "p50",
            "p75",
            "max",
            F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
        )
    )


def ratio_validation(df: DataFrame, ranges: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Per ratio: missing share, whether it exceeds one half, and anomalies outside twice the
    typical range (a positive lower bound doubled raises the floor, as specified).

    A single pass of conditional aggregates over the panel, then a reshape to one row per ratio.
    """
    ranges = ranges or TYPICAL_RANGES
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c, (lo, hi) in ranges.items():
        x = F.col(c)
        anomalous = x.isNotNull() & ((x < 2 * lo) | (x > 2 * hi))
        aggs += [
            F.count(F.when(x.isNull(), 1)).alias(f"{c}__missing"),
            F.count(F.when(anomalous, 1)).alias(f"{c}__count"),
            F.min(F.when(anomalous, x)).alias(f"{c}__min"),
            F.max(F.when(anomalous, x)).alias(f"{c}__max"),
        ]
    one = df.agg(*aggs)
    stacked = one.select(
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("ratio"),
                        F.col(f"{c}__missing").alias("missing"),
                        F.col(f"{c}__count").alias("anomaly_count"),
                        F.col(f"{c}__min").alias("anomaly_min"),
                        F.col(f"{c}__max").alias("anomaly_max"),
                    )
                    for c in ranges
                ]
            )
        ).alias("r"),
    )
    pct = F.try_divide(F.col("r.missing").cast("double"), F.col("_rows").cast("double"))
    return stacked.select(
        F.col("r.ratio").alias("ratio"),
        F.coalesce(pct, F.lit(0.0)).alias("missing_pct"),
        F.coalesce(pct > 0.5, F.lit(False)).alias("missing_exceeded"),
        (~F.coalesce(pct > 0.5, F.lit(False))).alias("is_valid"),
        F.col("r.anomaly_count").cast("bigint").alias("anomaly_count"),
        F.col("r.anomaly_min").alias("anomaly_min"),
        F.col("r.anomaly_max").alias("anomaly_max"),
    )
