"""Drift of each ratio's distribution from the rows a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import nan_to_null
from creditlens.operators.quantiles import rank_within, unpivot_values

BINS = 10
LEAST_SHARE = 0.0001
STALE_ABOVE = 0.25


def cut_points(rows: DataFrame, cols: list[str], bins: int = BINS) -> dict[str, list[float]]:
    """Per column, for k = 1 to bins - 1 the smallest value with at least k / bins of the values up to it; empty without values."""
    ranked = rank_within(unpivot_values(rows, [], cols), ["ratio"])
    sizes = ranked.groupBy("ratio").agg(F.count("*").alias("n"))
    ks = F.explode(F.sequence(F.lit(1), F.lit(bins - 1))).alias("k")
    wanted = sizes.select("ratio", "n", ks).selectExpr("ratio", "k", f"(k * n + {bins - 1}) div {bins} - 1 as _rank")
    found = ranked.join(F.broadcast(wanted), ["ratio", "_rank"]).select("ratio", "k", "value")  # bins - 1 rows a column
    cuts: dict[str, list[float]] = {c: [] for c in cols}
    for r in found.orderBy("ratio", "k").collect():
        cuts[r["ratio"]].append(r["value"])
    return cuts


def stability_index(rows: DataFrame, train: DataFrame, cols: list[str], bins: int = BINS) -> DataFrame:
    """Population stability index of every column in every ``period`` of ``rows`` against all of ``train``.

    A value's bin is the number of cut points below it; missing values have a bin of their own. Bins are counted for all
    columns in one aggregation, whose groups don't grow with the rows.
    """
    rows, train = (df.withColumns({c: nan_to_null(c) for c in cols}) for df in (rows, train))
    cuts = cut_points(train, cols, bins)

    def bin_of(c: str) -> F.Column:
        below = sum((F.when(F.col(c) > cut, 1).otherwise(0) for cut in cuts[c]), F.lit(0))
        return F.when(F.col(c).isNull(), bins).otherwise(below)

    def shares(df: DataFrame, keys: list[str]) -> DataFrame:
        """The share of each bin, at least the least share, in order."""
        long = df.select(*keys, *[bin_of(c).alias(c) for c in cols]).unpivot(keys, cols, "ratio", "bin")
        counts = long.groupBy("ratio", *keys).agg(
            F.count("*").alias("rows"), F.array(*[F.count_if(F.col("bin") == b) for b in range(bins + 1)]).alias("counts")
        )
        share = F.transform("counts", lambda n: F.greatest(n / F.col("rows"), F.lit(LEAST_SHARE)))
        return counts.select("ratio", *keys, "rows", share.alias("shares"))

    usual = shares(train, []).select("ratio", F.col("shares").alias("usual"))
    terms = F.zip_with("shares", "usual", lambda q, p: (q - p) * F.ln(q / p))
    psi = F.when(F.col("ratio").isin([c for c in cols if cuts[c]]), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b))
    compared = shares(rows, ["period"]).join(F.broadcast(usual), "ratio", "left")  # one row a column
    return compared.select("ratio", "period", "rows", psi.alias("psi")).withColumn(
        "stale", F.coalesce(F.col("psi") > STALE_ABOVE, F.lit(False))
    )
