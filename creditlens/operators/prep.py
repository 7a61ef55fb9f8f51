"""Leak-free preparation: chronological split, expanding time folds, imputation, outlier
clipping and scaling fitted on training rows only, and a persistable preprocessor.

Fitted statistics are a handful of numbers per column; they are gathered in one aggregation
(exact quantiles by distributed rank, see ``quantiles``) and applied as literals, so the
transform is a narrow projection that needs no join.
"""

from __future__ import annotations

import bisect
import itertools
import json
import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import clip
from creditlens.operators.neighbours import knn_candidates
from creditlens.operators.quantiles import column_quantiles, rank_within


def rows_at(df: DataFrame, places: list[int], counts: dict[str, int]) -> list[tuple[str, str]]:
    """(period, ticker) of the rows at some 0-based places in that order; ``counts`` has the rows per period.

    The counts tell in which period a place lies, so only the tickers of those periods are ranked, by a
    distributed sort.
    """
    periods = sorted(counts)
    starts = [0, *itertools.accumulate(counts[p] for p in periods)]
    at = [bisect.bisect_right(starts, place) - 1 for place in places]
    wanted = {(periods[i], place - starts[i]) for i, place in zip(at, places)}
    tickers = df.where(F.col("period").isin([p for p, _ in wanted])).select("period", "ticker")
    ranked = rank_within(tickers, ["period"], "ticker")
    found = ranked.where(reduce(or_, [(F.col("period") == p) & (F.col("_rank") == r) for p, r in wanted]))
    names = {(r["period"], r["_rank"]): r["ticker"] for r in found.collect()}
    return [(periods[i], names[periods[i], place - starts[i]]) for i, place in zip(at, places)]


def _from(row: tuple[str, str]) -> F.Column:
    """True for ``row`` and all rows after it."""
    return (F.col("period") > row[0]) | (F.col("period") == row[0]) & (F.col("ticker") >= row[1])


def _rows_per_period(df: DataFrame) -> dict[str, int]:
    return {r["period"]: r["count"] for r in df.groupBy("period").count().collect()}


def test_rows(df: DataFrame, test_size: float = 0.2) -> tuple[F.Column, bool]:
    """A condition that holds for the last floor(n * test_size) rows in (period, ticker) order, and whether
    their first period also holds earlier rows."""
    counts = _rows_per_period(df)
    n = sum(counts.values())
    cut = n - int(math.floor(n * test_size))
    if cut in (0, n):
        return F.lit(not cut), False
    first = rows_at(df, [cut], counts)[0]
    return _from(first), cut > sum(c for p, c in counts.items() if p < first[0])


def chronological_split(df: DataFrame, test_size: float = 0.2) -> DataFrame:
    """``split`` = 'test' for the last floor(n * test_size) rows in (period, ticker) order,
    'train' otherwise; ``straddles`` flags a period holding both train and test rows."""
    late, straddles = test_rows(df, test_size)
    return df.withColumns({"split": F.when(late, F.lit("test")).otherwise(F.lit("train")), "straddles": F.lit(straddles)})


def time_folds(train: DataFrame, k: int = 5) -> DataFrame:
    """``fold`` 0 for the earliest rows, then k test blocks of floor(n / (k + 1)) rows each."""
    counts = _rows_per_period(train)
    n = sum(counts.values())
    block = n // (k + 1)
    if not block:
        return train.withColumn("fold", F.lit(0))
    firsts = rows_at(train, [n - i * block for i in range(k, 0, -1)], counts)
    return train.withColumn("fold", sum((_from(row).cast("int") for row in firsts), F.lit(0)))


# ---------------------------------------------------------------- fitted statistics


def fit_quantiles(train: DataFrame, cols: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    return column_quantiles(train, cols, probs)


def fit_min_max(train: DataFrame, cols: list[str]) -> dict[str, list[float | None]]:
    row = train.agg(*[F.min(c).alias(f"{c}__lo") for c in cols], *[F.max(c).alias(f"{c}__hi") for c in cols]).first()
    return {c: [row[f"{c}__lo"], row[f"{c}__hi"]] for c in cols}


def fit_moments(train: DataFrame, cols: list[str]) -> dict[str, list[float | None]]:
    row = train.agg(*[F.avg(c).alias(f"{c}__m") for c in cols], *[F.stddev_pop(c).alias(f"{c}__s") for c in cols]).first()
    return {c: [row[f"{c}__m"], row[f"{c}__s"]] for c in cols}


def fill_values(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast("double")) for c, v in values.items() if v is not None})


def clip_columns(df: DataFrame, bounds: dict[str, list[float | None]]) -> DataFrame:
    return df.withColumns({c: clip(c, lo, hi) for c, (lo, hi) in bounds.items()})


def log_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: F.log1p(F.abs(F.col(c))) for c in cols})


def scale_columns(df: DataFrame, stats: dict[str, list[float | None]]) -> DataFrame:
    """(x - center) / spread with a zero spread replaced by 1; NULL stays NULL."""
    out = {}
    for c, (center, spread) in stats.items():
        if center is None:
            continue
        s = 1.0 if spread is None or spread == 0 else float(spread)
        out[c] = (F.col(c) - F.lit(float(center))) / F.lit(s)
    return df.withColumns(out)


def scaling_stats(train: DataFrame, cols: list[str], method: str) -> dict[str, list[float | None]]:
    """Center and spread per column: robust (median, IQR), standard (mean, population std)
    or minmax (min, max - min)."""
    if method == "robust":
        q = fit_quantiles(train, cols, [0.25, 0.5, 0.75])
        return {c: [v[1], (v[2] - v[0]) if v[0] is not None else None] for c, v in q.items()}
    if method == "standard":
        return fit_moments(train, cols)
    if method == "minmax":
        mm = fit_min_max(train, cols)
        return {c: [lo, (hi - lo) if lo is not None else None] for c, (lo, hi) in mm.items()}
    raise ValueError(f"unknown scaling method {method!r}")


# ---------------------------------------------------------------- KNN imputation


def tie_key(*cols: str) -> F.Column:
    """Row key whose string order is the order of ``cols`` (a NUL separator sorts first)."""
    return F.concat_ws("\u0000", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def knn_impute(
    rows: DataFrame,
    donors: DataFrame,
    cols: list[str],
    k: int = 5,
    key: tuple[str, ...] = ("ticker", "period"),
    fallback: dict[str, float | None] | None = None,
) -> DataFrame:
    """Fill each NULL of ``cols`` with the mean of that column over the k nearest donors
    that have it (nan-Euclidean distance over ``cols``, ties by key order, a row is never its
    own donor); without donors fill with ``fallback`` (the donors' column mean)."""
    keyed = rows.withColumn("tie", tie_key(*key))
    pool = donors.withColumn("tie", tie_key(*key)).select("tie", *cols)
    incomplete = keyed.where(F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 1)
    queries = incomplete.select("tie", *[F.col(c).cast("double") for c in cols])
    found = knn_candidates(queries, pool, cols, k, nan_aware=True, impute=True)
    means = found.groupBy("qid").pivot("feature", cols).agg(F.avg("value"))
    means = means.select(F.col("qid").alias("tie"), *[F.col(c).alias("_knn_" + c) for c in cols])
    fallback = fallback if fallback is not None else pool.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    joined = keyed.join(means, "tie", "left")
    filled = {
        c: F.coalesce(F.col(c), F.col("_knn_" + c), F.lit(fallback.get(c)).cast("double")) for c in cols
    }
    return joined.withColumns(filled).drop("tie", *["_knn_" + c for c in cols])


# ---------------------------------------------------------------- preprocessor


class Preprocessor:
    """Imputation, outlier treatment and scaling, each fitted on the raw training rows.

    impute: 'knn' (k nearest training rows) or 'median'; outliers: 'winsorize' (train 1st /
    99th percentiles), 'clip' (train min / max) or 'log_transform'; scaling: 'robust',
    'standard' or 'minmax'.  All statistics come from the raw training values, not from
    each other's output; ``transform`` applies impute, then outliers, then scaling.
    """

    def __init__(self, cols: list[str], impute: str = "knn", outliers: str = "winsorize", scaling: str = "robust", k: int = 5):
        self.cols, self.impute, self.outliers, self.scaling, self.k = list(cols), impute, outliers, scaling, k

    def fit(self, train: DataFrame) -> "PreprocessorModel":
        cols = self.cols
        if self.outliers not in ("winsorize", "clip", "log_transform"):
            raise ValueError(f"unknown outlier method {self.outliers!r}")
        # every quantile the steps need, found by one distributed ranking pass
        probs = sorted({0.5, *((0.01, 0.99) if self.outliers == "winsorize" else ()), *((0.25, 0.75) if self.scaling == "robust" else ())})
        q = fit_quantiles(train, cols, probs)
        at = {p: i for i, p in enumerate(probs)}
        medians = {c: v[at[0.5]] for c, v in q.items()}
        means = {c: v[0] for c, v in fit_moments(train, cols).items()}
        if self.outliers == "winsorize":
            bounds = {c: [v[at[0.01]], v[at[0.99]]] for c, v in q.items()}
        elif self.outliers == "clip":
            bounds = fit_min_max(train, cols)
        else:
            bounds = {}
        if self.scaling == "robust":
            scale = {c: [v[at[0.5]], (v[at[0.75]] - v[at[0.25]]) if v[at[0.25]] is not None else None] for c, v in q.items()}
        else:
            scale = scaling_stats(train, cols, self.scaling)
        params = {
            "cols": cols,
            "impute": self.impute,
            "outliers": self.outliers,
            "scaling": self.scaling,
            "k": self.k,
            "medians": medians,
            "means": means,
            "bounds": bounds,
            "scale": scale,
        }
        donors = train.select("ticker", "period", *cols) if self.impute == "knn" else None
        return PreprocessorModel(params, donors)


class PreprocessorModel:
    """A fitted preprocessor: JSON parameters plus, for KNN imputation, the donor rows."""

    def __init__(self, params: dict, donors: DataFrame | None):
        self.params, self.donors = params, donors

    def transform(self, df: DataFrame) -> DataFrame:
        p, cols = self.params, self.params["cols"]
        if p["impute"] == "knn":
            out = knn_impute(df, self.donors, cols, p["k"], fallback=p["means"])
        else:
            out = fill_values(df, p["medians"])
        if p["outliers"] == "log_transform":
            out = log_columns(out, cols)
        else:
            out = clip_columns(out, p["bounds"])
        return scale_columns(out, p["scale"])

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(self.params),)], "params string").coalesce(1).write.mode("overwrite").json(
            f"{path}/params"
        )
        if self.donors is not None:
            self.donors.write.mode("overwrite").parquet(f"{path}/donors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreprocessorModel":
        params = json.loads(spark.read.json(f"{path}/params").first()["params"])
        donors = spark.read.parquet(f"{path}/donors") if params["impute"] == "knn" else None
        return cls(params, donors)
