"""Explanations against listing all subsets, and training from stored tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from creditlens.plans import model_jobs

FEATURES = ["a", "b", "c", "d"]


def _table(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4)).round(1)
    target = ((x[:, 0] > 0) & (x[:, 1] > -0.5) | (x[:, 2] > 1.2)).astype(int)
    rows = [(f"T{i:03}", f"{2000 + i // 40}Q{i // 10 % 4 + 1}", int(t), *map(float, r)) for i, (t, r) in enumerate(zip(target, x))]
    return spark.createDataFrame(rows, ["ticker", "period", "target", *FEATURES])


def _known(leaves, row, features):
    """The forest's prediction when only some features are known."""
    inside = (row > leaves.low) & (row <= leaves.high)
    return sum(v * np.prod([i[f] if f in features else s[f] for f in range(len(row))]) for v, i, s in zip(leaves.value, inside, leaves.share))


def test_early_warning_lists_open_companies(spark, sf001):
    from creditlens.plans import panel_jobs

    ranked = model_jobs.early_warning_scores(spark, sf001).orderBy("rank").collect()
    last = panel_jobs.event_based_target(spark, sf001).where("period rlike '^[0-9]{4}Q[1-4]$'").groupBy("ticker").agg(F.max("period").alias("period"))
    healthy = panel_jobs.distress_onset_target(spark, sf001).where("onset is null").join(last, ["ticker", "period"])
    assert {(r.ticker, r.period) for r in ranked} == {(r.ticker, r.period) for r in healthy.collect()}
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    order = [(-r.distress_probability, r.ticker) for r in ranked]
    assert order == sorted(order) and all(0 <= r.distress_probability <= 1 for r in ranked)
