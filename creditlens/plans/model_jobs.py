"""Training, tuning, persistence, batch scoring and evaluation jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from creditlens.functions.arithmetic import nan_to_null
from creditlens.functions.periods import quarter_number
from creditlens.operators import explain, metrics, models, onset, panel, prep, resample
from creditlens.operators.panel import KEY, RATIOS
from creditlens.plans import panel_jobs, prep_jobs
from creditlens.session import run_dir, scratch, stage
from creditlens.sources.statements import write_table


def _train_and_score(spark: SparkSession, tables_dir: str, kind: str, params: dict | None = None):
    train, test, pre, folder = prep_jobs.prepare(spark, tables_dir)
    model = models.fit(kind, train, RATIOS, params)
    bundle = f"{folder}/{kind}_bundle"
    models.save_bundle(spark, bundle, model, pre, kind, {**(models.FOREST_DEFAULTS if kind == "forest" else models.BOOSTING_DEFAULTS), **(params or {})}, RATIOS)
    return model, models.score(model, test), train, test, pre, bundle


def random_forest_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted forest (200 trees, depth 10, seed 42) scored on the test rows; the
    model is saved with its settings and importances."""
    _, scored, *_ = _train_and_score(spark, tables_dir, "forest")
    return scored.select(*KEY, "distress_probability", "prediction")


def gradient_boosting_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees (200 rounds, rate 0.05, depth 5, seed 42) scored on the test rows."""
    _, scored, *_ = _train_and_score(spark, tables_dir, "boosting")
    return scored.select(*KEY, "distress_probability", "prediction")


def feature_importance_top(spark: SparkSession, tables_dir: str, top: int = 15) -> DataFrame:
    """Features of the trained forest by descending importance."""
    model, *_ = _train_and_score(spark, tables_dir, "forest")
    return models.importance_table(spark, model, RATIOS, top)


def _folded_train(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    train, _, _, _ = prep_jobs.prepare(spark, tables_dir)
    return prep.time_folds(train, k)


def grid_search_tuning(spark: SparkSession, tables_dir: str, k: int = 5, parallelism: int = 8) -> DataFrame:
    """Mean F1 over expanding time folds for every forest and boosting candidate; the best
    is refitted on all training rows and saved."""
    folded = _folded_train(spark, tables_dir, k)
    results = models.tune(folded, RATIOS, k, parallelism)
    best = next(r for r in results if r["best"])
    model = models.fit(best["model"], folded, RATIOS, json.loads(best["params"]))
    models.save_bundle(spark, run_dir(spark, "tuned_model"), model, None, best["model"], json.loads(best["params"]), RATIOS)
    return spark.createDataFrame(
        [(r["model"], r["params"], float(r["mean_f1"]), r["best"]) for r in results],
        "model string, params string, mean_f1 double, best boolean",
    )


def cross_validation_report(spark: SparkSession, tables_dir: str, k: int = 5, resampling: bool = False) -> DataFrame:
    """Per-fold precision, recall and F1 of the forest, then their mean and sample deviation."""
    folded = _folded_train(spark, tables_dir, k)
    smote = (lambda t: resample.smote(t, RATIOS)) if resampling else None
    rows = models.fold_scores("forest", folded, RATIOS, {}, k, resample=smote)
    folds = spark.createDataFrame(
        [(str(r["fold"]), float(r["precision"]), float(r["recall"]), float(r["f1"])) for r in rows],
        "fold string, precision double, recall double, f1 double",
    )
    summary = folds.agg(
        *[F.avg(c).alias("m_" + c) for c in ("precision", "recall", "f1")],
        *[F.stddev_samp(c).alias("s_" + c) for c in ("precision", "recall", "f1")],
    )
    mean = summary.select(F.lit("mean").alias("fold"), *[F.col("m_" + c).alias(c) for c in ("precision", "recall", "f1")])
    std = summary.select(F.lit("std").alias("fold"), *[F.col("s_" + c).alias(c) for c in ("precision", "recall", "f1")])
    return folds.unionByName(mean).unionByName(std)


def _training_job(spark: SparkSession, tables_dir: str, model: str = "forest", rows: DataFrame | None = None):
    kind = {"forest": "forest", "boosting": "boosting"}[model]
    train, test, pre, folder = prep_jobs.prepare(spark, tables_dir, rows=rows)
    with scratch(spark):
        balanced = resample.smote(train, RATIOS).select(*KEY, "target", *RATIOS)
        balanced = stage(balanced, "resampled_train")
        fitted = models.fit(kind, balanced, RATIOS)
    bundle = f"{folder}/{kind}_bundle"
    params = models.FOREST_DEFAULTS if kind == "forest" else models.BOOSTING_DEFAULTS
    models.save_bundle(spark, bundle, fitted, pre, kind, params, RATIOS)
    scored = models.score(fitted, test)
    return {"model": fitted, "scored": scored, "test": test, "bundle": bundle, "folder": folder, "kind": kind}


def model_training_job(spark: SparkSession, tables_dir: str, model: str = "forest") -> DataFrame:
    """Prepare, oversample the training rows only, fit, save the bundle and report the
    test-set precision, recall, F1, ROC AUC and PR AUC."""
    job = _training_job(spark, tables_dir, model)
    scored = job["scored"].select(F.col("distress_probability").alias("score"), F.col("target").alias("label"))
    scored = stage(scored, "test_scores")
    m = metrics.classification_metrics(scored).first()
    aucs = metrics.auc_summary(scored)
    return spark.createDataFrame(
        [(model, m["precision"], m["recall"], m["f1"], aucs["roc_auc"], aucs["pr_auc"], job["test"].count())],
        "model string, precision double, recall double, f1 double, roc_auc double, pr_auc double, test_rows bigint",
    )


def model_bundle_persist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the trained bundle, load it back and score the test rows with both copies."""
    job = _training_job(spark, tables_dir)
    loaded = models.load_bundle(spark, job["bundle"])
    before = job["scored"].select(*KEY, F.col("distress_probability").alias("probability_before"))
    after = models.score(loaded["model"], job["test"]).select(*KEY, F.col("distress_probability").alias("probability_after"))
    return before.join(after, KEY)


def score_batch(spark: SparkSession, bundle_path: str, batch: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Apply a saved bundle (preprocessor inside) to raw feature rows.

    All columns of ``batch`` are kept as they are, then come ``distress_probability`` and ``prediction``,
    which replace older columns of these names.
    """
    bundle = models.load_bundle(spark, bundle_path)
    features = bundle["settings"]["features"]
    kept = [c for c in batch.columns if c not in ("distress_probability", "prediction")]
    rows = batch.select(F.struct(*kept).alias("_row"), *[F.col(c) for c in dict.fromkeys([*KEY, *features])])
    ready = bundle["preprocessor"].transform(rows) if bundle["preprocessor"] is not None else rows
    scored = models.score(bundle["model"], ready, threshold)
    label = F.when(F.col("distress_probability") > F.lit(threshold), F.lit("Distress")).otherwise(F.lit("Healthy"))
    return scored.select("_row.*", "distress_probability", label.alias("prediction"))


def batch_scoring(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Score the raw test rows with the saved bundle of the training job, and write them with all their columns."""
    rows = prep_jobs.split_rows(spark, tables_dir)
    job = _training_job(spark, tables_dir, rows=rows)
    raw = rows.where(F.col("split") == "test").select(*KEY, *RATIOS)
    out = run_dir(spark, "batch_scoring")
    write_table(score_batch(spark, job["bundle"], raw, threshold), out)
    return spark.read.parquet(out).select(*KEY, "distress_probability", "prediction")


def learning_curve(spark: SparkSession, tables_dir: str, shares: tuple[float, ...] = (0.2, 0.4, 0.6, 0.8, 1.0)) -> DataFrame:
    """Training and test F1 of the forest trained on growing early shares of training periods."""
    train, test, _, _ = prep_jobs.prepare(spark, tables_dir)
    periods = sorted(r["period"] for r in train.select("period").distinct().collect())
    rows = []
    for share in shares:
        keep = periods[: max(1, int(round(share * len(periods))))]
        part = train.where(F.col("period") <= keep[-1])
        model = models.fit("forest", part, RATIOS)
        rows.append((float(share), part.count(), models.f1_of(models.score(model, part)), models.f1_of(models.score(model, test))))
    return spark.createDataFrame(rows, "share double, train_rows bigint, train_f1 double, test_f1 double")


def evaluation_bundle(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Confusion matrix, ROC and PR points, importances and class report of the trained model
    written as five tables under one folder; returns each table's row count."""
    job = _training_job(spark, tables_dir)
    scored = job["scored"].select(F.col("distress_probability").alias("score"), F.col("target").alias("label"))
    scored = stage(scored, "test_scores")
    out = out_dir or run_dir(spark, "evaluation_bundle")
    tables = {
        "confusion_matrix": metrics.confusion_matrix(scored),
        "roc_curve": metrics.roc_curve(scored),
        "precision_recall_curve": metrics.precision_recall_curve(scored),
        "feature_importance": models.importance_table(spark, job["model"], RATIOS, top=len(RATIOS)),
        "classification_report": metrics.classification_report(scored),
    }
    counts = []
    for name, df in tables.items():
        write_table(df, f"{out}/{name}")
        counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(counts, "table string, rows bigint")


def prediction_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each ratio raised or lowered the forest's distress probability of every test row."""
    train, test, _, _ = prep_jobs.prepare(spark, tables_dir)
    return explain.explained_predictions(models.fit("forest", train, RATIOS), test, RATIOS, KEY)


REQUIRED = (*KEY, "target")
#: Columns that scoring adds; they are no features of a table that was scored before.
SCORING_COLUMNS = {"features", "rawPrediction", "probability", "prediction", "distress_probability"}


def fit_and_save(spark: SparkSession, train: DataFrame, features: list[str], path: str) -> tuple[prep.PreprocessorModel, list[str]]:
    """Fit the default preprocessor and forest on raw ``train`` rows and save both with the feature names.

    Features without any value are left out.  Returns the preprocessor and the features used.
    """
    counts = train.agg(*[F.count(f"`{f}`") for f in features]).first()
    used = [f for f, n in zip(features, counts) if n]
    preprocessor = prep.Preprocessor(used).fit(train)
    ready = stage(preprocessor.transform(train).select("target", *used), "processed_train")
    model = models.fit("forest", ready, used)
    models.save_bundle(spark, path, model, preprocessor, "forest", models.FOREST_DEFAULTS, used)
    return preprocessor, used


def train_from_table(spark: SparkSession, table: str, test_size: float = 0.2, bundle: str | None = None) -> DataFrame:
    """Train the distress forest from a stored table and score its last rows in time.

    The Parquet table needs ``ticker``, ``period`` and ``target``; all other numeric columns are features,
    whatever they are called.  Test rows shape neither the preprocessor nor the model, which are saved together
    as ``bundle``.  Rows without a target are scored but not learned from.
    """
    stored = spark.read.parquet(table)
    missing = [c for c in REQUIRED if c not in stored.columns]
    if missing:
        raise ValueError(f"{table} lacks the required columns {', '.join(missing)}")
    features = [f.name for f in stored.schema if isinstance(f.dataType, NumericType) and f.name not in {*REQUIRED, *SCORING_COLUMNS}]
    rows = stored.select(*REQUIRED, *[nan_to_null(F.col(f"`{f}`").cast("double")).alias(f) for f in features])
    late, _ = prep.test_rows(rows, test_size)
    bundle = bundle or run_dir(spark, "stored_features_model")
    fit_and_save(spark, rows.where(~late & F.col("target").isNotNull()), features, bundle)
    return score_batch(spark, bundle, rows.where(late)).select(*REQUIRED, "distress_probability")


def stored_features_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled feature table with all ratio, temporal and sector-relative features, and train from it."""
    accounts = panel_jobs.written_accounts(spark, tables_dir)
    target = panel_jobs.event_based_target(spark, tables_dir, accounts).select(*REQUIRED)
    table = run_dir(spark, "labelled_features")
    write_table(panel_jobs.feature_panel(spark, tables_dir, accounts=accounts).join(target, KEY), table)
    return train_from_table(spark, table)


def early_warning_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the companies that are still healthy by their chance of distress within the next four quarters.

    The model learns from quarters whose whole horizon has passed, else the onsets that are known
    early would make distress look commoner than it is.  Scored is each company's latest quarter, if its outcome is open.
    """
    accounts = panel_jobs.written_accounts(spark, tables_dir)
    target = stage(panel_jobs.event_based_target(spark, tables_dir, accounts).select(*REQUIRED), "labelled")
    healthy = onset.distress_onset(target, panel_jobs.read_table(spark, tables_dir, "credit_events"))
    quarter = quarter_number()
    latest = target.agg(F.max(quarter)).first()[0]
    last = target.where(quarter.isNotNull()).groupBy("ticker").agg(F.max("period").alias("last"))
    rows = healthy.join(last, "ticker").join(panel.compute_ratios(accounts), KEY)
    rows = stage(rows.withColumn("quarter", quarter), "onset_rows")
    train = rows.where(F.col("quarter") + onset.HORIZON <= latest).select(*KEY, F.col("onset").alias("target"), *RATIOS)
    bundle = run_dir(spark, "early_warning_model")
    fit_and_save(spark, train, RATIOS, bundle)
    open_rows = rows.where("onset is null and period = last").select(*KEY, *RATIOS)
    scored = score_batch(spark, bundle, open_rows).select(*KEY, "distress_probability")
    # One row a company, so a single ordered pass can number them.
    rank = F.row_number().over(Window.orderBy(F.desc("distress_probability"), "ticker"))
    out = run_dir(spark, "early_warning_scores")
    write_table(scored.withColumn("rank", rank), out)
    return spark.read.parquet(out)
