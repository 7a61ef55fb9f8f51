"""Hand-built edge cases for the expressions and building blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from creditlens.functions.arithmetic import clip, nan_to_null, safe_divide
from creditlens.operators.cumulative import running_totals
from creditlens.operators.quantiles import column_quantiles, exact_quantiles


def test_safe_divide_and_clip(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (None, 2.0), (3.0, None), (4.0, 2.0)], "n double, d double")
    got = [r.q for r in df.select(safe_divide("n", "d").alias("q")).collect()]
    assert got == [None, None, None, None, 2.0]
    filled = [r.q for r in df.select(safe_divide("n", "d", 0.0).alias("q")).collect()]
    assert filled == [0.0, 0.0, 0.0, 0.0, 2.0]
    c = spark.createDataFrame([(None,), (-5.0,), (0.5,), (9.0,)], "x double")
    assert [r.y for r in c.select(clip("x", 0.0, 1.0).alias("y")).collect()] == [None, 0.0, 0.5, 1.0]
    nan = spark.createDataFrame([(float("nan"),), (float("inf"),), (1.0,)], "x double")
    assert [r.y for r in nan.select(nan_to_null("x").alias("y")).collect()] == [None, float("inf"), 1.0]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_exact_quantiles_with_ties_match_numpy(spark, partitions):
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.normal(size=500), np.zeros(400), [7.0] * 5])  # a hot repeated value
    df = spark.createDataFrame([("g", float(v)) for v in vals], "ratio string, value double")
    probs = {"a": 0.01, "b": 0.25, "c": 0.5, "d": 0.99}
    row = exact_quantiles(df, ["ratio"], probs, partitions=partitions).first()
    for name, q in probs.items():
        assert row[name] == pytest.approx(np.quantile(vals, q), rel=1e-12, abs=1e-12)


def test_column_quantiles_single_and_empty(spark):
    df = spark.createDataFrame([(1.0, None), (None, None)], "a double, b double")
    q = column_quantiles(df, ["a", "b"], [0.01, 0.99])
    assert q["a"] == [1.0, 1.0] and q["b"] == [None, None]


def test_running_totals_match_pandas(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"k": rng.choice(["hot"] * 8 + ["a", "b"], 400), "t": rng.permutation(400), "v": rng.integers(-3, 4, 400)})
    got = running_totals(spark.createDataFrame(pdf), ["k"], ["t"], ["v"], partitions=7).toPandas()
    want = pdf.sort_values(["k", "t"]).assign(v_cum=lambda d: d.groupby("k")["v"].cumsum())
    merged = want.merge(got, on=["k", "t"], suffixes=("", "_g"))
    assert (merged["v_cum"] == merged["v_cum_g"]).all() and len(merged) == 400
