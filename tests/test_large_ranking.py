"""Ranks and running totals over enough rows that a range shuffle samples its bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditlens.operators import panel, quantiles
from creditlens.operators.cumulative import running_totals
from creditlens.operators.quantiles import rank_within
from creditlens.plans import model_jobs, prep_jobs
from creditlens.sources.tables import SCHEMAS

ROWS = 300_000


@pytest.fixture(scope="module")
def rows(spark):
    """A third of the rows share one key; values repeat, and a wide column rides along."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.pmod(F.xxhash64("id"), F.lit(500)))
    return spark.range(ROWS).select("id", key.alias("k"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(9000)).cast("double").alias("value"), F.repeat(F.lit("x"), 50).alias("extra"))


def test_ranks_are_complete_and_ordered(rows):
    ranked = rank_within(rows, ["k"], partitions=24)
    plain = F.row_number().over(Window.partitionBy("k").orderBy("_rank")) - 1
    steps = F.lag("value").over(Window.partitionBy("k").orderBy("_rank"))
    wrong = ranked.withColumns({"plain": plain, "last": steps})
    assert ranked.count() == ROWS
    assert wrong.where("plain <> _rank or last > value").count() == 0


def test_quantiles_of_whole_columns_are_exact_without_moving_them(rows, monkeypatch):
    monkeypatch.delattr(quantiles, "stage")
    noise = F.xxhash64("id", F.lit(2)) / 1e15
    wide = rows.select("k", "value", F.when(F.col("id") % 5 > 0, noise).alias("noise"), F.when(noise > 0, F.lit(np.inf)).otherwise(noise).alias("endless"))
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    found = quantiles.column_quantiles(wide, wide.columns, probs)
    for name, column in wide.toPandas().items():
        with np.errstate(invalid="ignore"):
            want = [np.quantile(column.dropna(), p) for p in probs]
        finite = np.isfinite(want)
        assert np.array(found[name])[finite] == pytest.approx(np.array(want)[finite], rel=1e-12)


@pytest.fixture
def small_tables(spark, tmp_path):
    """A few statement lines of 63 company-quarters, without events."""
    lines = [(i, f"T{i % 9}", f"20{10 + i % 7}Q1", "balance_sheet", account, float(i), "filing_html", None) for i in range(63) for account in ("Total Activo", "Patrimonio Neto")]
    companies = [(f"T{i}", i, f"Company {i}", "Energy", "General", None) for i in range(9)]
    for name, rows in {"statement_lines": lines, "companies": companies, "credit_events": []}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.fixture
def pivots(monkeypatch):
    """The calls that pivot the feed, each of which shuffles all of it."""
    calls, pivot = [], panel.pivot_panel
    monkeypatch.setattr(panel, "pivot_panel", lambda *a: calls.append(a) or pivot(*a))
    return calls


def test_labelled_panel_pivots_the_feed_once(spark, small_tables, pivots):
    assert prep_jobs.labelled_panel(spark, small_tables).count() == 63
    assert len(pivots) == 1


def test_stored_features_pivot_the_feed_once(spark, small_tables, pivots, monkeypatch):
    monkeypatch.setattr(model_jobs, "train_from_table", lambda session, table: session.read.parquet(table))
    assert model_jobs.stored_features_training(spark, small_tables).count() == 63
    assert len(pivots) == 1


def test_early_warning_pivots_the_feed_once(spark, small_tables, pivots, monkeypatch):
    trained = []
    monkeypatch.setattr(model_jobs, "fit_and_save", lambda session, train, *a: trained.append(train.count()))
    monkeypatch.setattr(model_jobs, "score_batch", lambda session, bundle, rows: rows.withColumn("distress_probability", F.lit(0.5)))
    assert model_jobs.early_warning_scores(spark, small_tables).count() == 9
    assert trained[0] > 0 and len(pivots) == 1


def test_running_totals_match_a_window(rows):
    got = running_totals(rows, ["k"], ["value", "id"], ["id"], partitions=24)
    plain = F.sum("id").over(Window.partitionBy("k").orderBy("value", "id").rowsBetween(Window.unboundedPreceding, 0))
    assert got.count() == ROWS
    assert got.withColumn("plain", plain).where("plain <> id_cum").count() == 0


def classes(spark, majority, minority):
    n = F.col("id")
    noise = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1000)) / 1000
    return spark.range(majority + minority).select(
        F.concat(F.lit("T"), n.cast("string")).alias("ticker"), F.lit("2020Q1").alias("period"), (n < minority).cast("int").alias("target"),
        (noise(1) + (n < minority).cast("int") * 0.5).alias("a"), noise(2).alias("b"),
    )
