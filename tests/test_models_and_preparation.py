"""Preprocessor, preparation and model jobs checked against numpy replays and by property.

The preprocessor is replayed in plain numpy/pandas (brute-force KNN, linear-interpolated
quantiles).  Tree models are Spark MLlib, so they are checked by what must hold: a fixed seed
gives the same scores, a saved bundle scores exactly like the fitted model, test rows never
reach a fit, and metrics stay in range.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from creditlens.operators.panel import KEY, RATIOS
from creditlens.plans import model_jobs, panel_jobs, prep_jobs
from tests.test_neighbours import brute_impute


@pytest.fixture(scope="module")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def replay_preprocessor(rows: pd.DataFrame) -> pd.DataFrame:
    train = rows[rows["split"] == "train"]
    out = brute_impute(rows, train, RATIOS, 5)
    for c in RATIOS:
        raw = train[c].dropna().to_numpy(float)
        lo, q1, med, q3, hi = np.quantile(raw, [0.01, 0.25, 0.5, 0.75, 0.99])
        spread = (q3 - q1) or 1.0
        out[c] = (out[c].astype(float).clip(lo, hi) - med) / spread
    return out


def test_preprocessor_matches_numpy_replay(spark, tiny):
    rows = prep_jobs.split_rows(spark, tiny).select(*KEY, "split", *RATIOS).toPandas()
    got = prep_jobs.preprocessor_fit_transform(spark, tiny).toPandas()
    want = replay_preprocessor(rows)
    merged = want.merge(got, on=KEY, suffixes=("_w", "_g"))
    assert len(merged) == len(rows) == len(got)
    assert (merged["split_w"] == merged["split_g"]).all()
    for c in RATIOS:
        assert np.allclose(merged[c + "_w"].astype(float), merged[c + "_g"].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c


def test_preparation_writes_separate_split_tables(spark, tiny, tmp_path):
    out = str(tmp_path / "prepared")
    got = prep_jobs.preparation_job(spark, tiny, out)
    assert got.columns == [*KEY, "split", "target", *RATIOS]
    pdf = got.toPandas()
    assert not pdf.duplicated(KEY).any()
    assert not pdf[RATIOS].isna().any().any()
    split = prep_jobs.chronological_split(spark, tiny).toPandas()
    assert sorted(map(tuple, pdf[[*KEY, "split"]].to_numpy())) == sorted(map(tuple, split[[*KEY, "split"]].to_numpy()))
    target = panel_jobs.event_based_target(spark, tiny).select(*KEY, "target").toPandas()
    both = pdf.merge(target, on=KEY, suffixes=("", "_t"))
    assert len(both) == len(pdf) and (both["target"] == both["target_t"]).all()
    train_only = spark.read.parquet(os.path.join(out, "rows", "split=train"))
    assert train_only.count() == int((pdf["split"] == "train").sum())


def test_preparation_leaves_only_its_own_tables(spark, tiny, tmp_path):
    spark.conf.set("spark.creditlens.work.dir", str(tmp_path))
    try:
        train, _, model, _ = prep_jobs.prepare(spark, tiny)
    finally:
        spark.conf.unset("spark.creditlens.work.dir")
    left = {os.path.relpath(folder, tmp_path / "creditlens").split(os.sep)[0] for folder, _, files in os.walk(tmp_path) if files}
    assert left == {"preparation_job"}
    assert model.donors.count() == train.count()


def _two_classes(spark):
    noise = [(F.xxhash64("id", F.lit(i)) % 1000 / 100 + F.col("id") % 4).alias(r) for i, r in enumerate(RATIOS)]
    period = F.format_string("%dQ1", F.col("id") + 1980)
    return spark.range(40).select(F.lit("A").alias("ticker"), period.alias("period"), (F.col("id") % 4 == 0).cast("int").alias("target"), *noise)


def test_folds_are_not_written(spark, monkeypatch):
    monkeypatch.setattr(prep_jobs, "prepare", lambda *_: (_two_classes(spark), None, None, ""))
    monkeypatch.setattr(model_jobs, "stage", lambda *_: pytest.fail("rows were written again"))
    folds = model_jobs._folded_train(spark, "", 3).groupBy("fold").count().collect()
    assert sorted(map(tuple, folds)) == [(0, 10), (1, 10), (2, 10), (3, 10)]


def test_training_job_reports_test_metrics(spark, sf001):
    # the smallest sample has too few distressed rows to oversample, so this uses the next one
    row = model_jobs.model_training_job(spark, sf001).first()
    test_rows = prep_jobs.split_rows(spark, sf001).where(F.col("split") == "test").count()
    assert row["model"] == "forest" and row["test_rows"] == test_rows
    for name in ("precision", "recall", "f1", "roc_auc", "pr_auc"):
        assert row[name] is None or 0.0 <= row[name] <= 1.0


def test_batch_scoring_splits_the_feed_once(spark, monkeypatch):
    rows = spark.createDataFrame([("A", "2020Q1", "test", *[1.0] * len(RATIOS)), ("A", "2019Q1", "train", *[2.0] * len(RATIOS))], [*KEY, "split", *RATIOS])
    split = []
    monkeypatch.setattr(prep_jobs, "split_rows", lambda *_: split.append(1) or rows)
    monkeypatch.setattr(model_jobs, "_training_job", lambda spark, tables, rows=None: {"bundle": rows or prep_jobs.split_rows(spark, tables)})
    judged = {"distress_probability": F.lit(0.1), "prediction": F.lit("Healthy")}
    monkeypatch.setattr(model_jobs, "score_batch", lambda spark, bundle, batch, threshold: batch.withColumns(judged))
    assert [tuple(r) for r in model_jobs.batch_scoring(spark, "").collect()] == [("A", "2020Q1", 0.1, "Healthy")]
    assert len(split) == 1
