"""KNN imputation and resampling checked against brute-force numpy versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditlens.operators import prep
from creditlens.operators.panel import RATIOS
from creditlens.plans import prep_jobs

COLS = ["a", "b", "c"]


def nan_dist(x, y):
    m = ~np.isnan(x) & ~np.isnan(y)
    if not m.any():
        return math.inf
    return math.sqrt(len(x) / m.sum() * ((x[m] - y[m]) ** 2).sum())


def brute_impute(rows: pd.DataFrame, donors: pd.DataFrame, cols, k):
    out = rows.copy()
    key = lambda r: f"{r['ticker']}\u0000{r['period']}"
    dkeys = [key(r) for _, r in donors.iterrows()]
    dmat = donors[cols].to_numpy(float)
    means = donors[cols].mean()
    for i, r in rows.iterrows():
        x = r[cols].to_numpy(float)
        for j, c in enumerate(cols):
            if not np.isnan(x[j]):
                continue
            cands = []
            for dk, dv in zip(dkeys, dmat):
                if dk == key(r) or np.isnan(dv[j]):
                    continue
                d = nan_dist(x, dv)
                if math.isfinite(d):
                    cands.append((d, dk, dv[j]))
            cands.sort(key=lambda t: (t[0], t[1]))
            out.loc[i, c] = np.mean([t[2] for t in cands[:k]]) if cands else means[c]
    return out


def test_knn_impute_small_with_ties_and_gaps(spark):
    # hand-made rows: duplicates (distance ties), a row sharing no column with some donors,
    # a column missing in every donor but one
    rows = [
        ("A", "1", 1.0, 2.0, None),
        ("B", "1", 1.0, 2.0, 5.0),
        ("C", "1", 1.0, 2.0, 7.0),
        ("D", "1", None, None, 3.0),
        ("E", "1", 4.0, None, 1.0),
        ("F", "1", 0.0, 0.0, None),
        ("G", "1", None, 9.0, None),
    ]
    df = spark.createDataFrame(rows, "ticker string, period string, a double, b double, c double")
    got = prep.knn_impute(df, df, COLS, k=2).toPandas().sort_values("ticker").reset_index(drop=True)
    want = brute_impute(df.toPandas(), df.toPandas(), COLS, 2).sort_values("ticker").reset_index(drop=True)
    pd.testing.assert_frame_equal(got[["ticker", *COLS]], want[["ticker", *COLS]], check_dtype=False)


def test_knn_imputation_matches_brute_force_on_sample(spark, sf001):
    rows = prep_jobs.split_rows(spark, sf001).select("ticker", "period", "split", *RATIOS)
    train = rows.where(F.col("split") == "train")
    got = prep.knn_impute(rows, train, RATIOS, 5, fallback={c: v[0] for c, v in prep.fit_moments(train, RATIOS).items()})
    got = got.toPandas().sort_values(["ticker", "period"]).reset_index(drop=True)
    pdf = rows.toPandas()
    sample = pdf[pdf[RATIOS].isna().any(axis=1)].sort_values(["ticker", "period"]).head(40)
    want = brute_impute(sample, pdf[pdf["split"] == "train"], RATIOS, 5)
    merged = want.merge(got, on=["ticker", "period"], suffixes=("_w", "_g"))
    assert len(merged) == len(sample)
    for c in RATIOS:
        assert np.allclose(merged[c + "_w"].astype(float), merged[c + "_g"].astype(float), rtol=1e-9, atol=1e-12)


def _train_frame(spark, n_major=60, n_minor=12, seed=3):
    rng = np.random.default_rng(seed)
    rows = [(f"T{i:03d}", "2020Q1", 0, *map(float, rng.normal(0, 1, 3))) for i in range(n_major)]
    rows += [(f"M{i:03d}", "2020Q1", 1, *map(float, rng.normal(2, 1, 3))) for i in range(n_minor)]
    return spark.createDataFrame(rows, "ticker string, period string, target int, a double, b double, c double")


def test_split_rows_are_written_once(spark, monkeypatch):
    written = []
    rows = spark.createDataFrame([("A", f"{y}Q1", y % 2, *[float(y)] * len(RATIOS)) for y in range(2000, 2010)], ["ticker", "period", "target", *RATIOS])
    monkeypatch.setattr(prep_jobs, "labelled_panel", lambda *_: rows)
    monkeypatch.setattr(prep_jobs, "stage", lambda df, job: written.append(job) or df)
    found = prep_jobs.split_rows(spark, "")
    assert written == ["labelled_panel"]
    assert [r.period for r in found.where("split = 'test'").orderBy("period").collect()] == ["2008Q1", "2009Q1"]
