"""Jobs that turn the labelled panel into leak-free training data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import drift, prep, resample
from creditlens.operators.panel import KEY, RATIOS
from creditlens.plans import panel_jobs
from creditlens.session import run_dir, scratch, stage
from creditlens.sources.statements import write_table

log = logging.getLogger(__name__)


def labelled_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winsorized ratios with the event-based target, one row per company-quarter."""
    accounts = panel_jobs.written_accounts(spark, tables_dir)
    target = panel_jobs.event_based_target(spark, tables_dir, accounts).select(*KEY, "target")
    return panel_jobs.winsorized_ratios(spark, tables_dir, accounts=accounts).join(target, KEY)


def chronological_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    """Train / test by time: the last ``test_size`` share of rows in (period, ticker) order."""
    return prep.chronological_split(labelled_panel(spark, tables_dir), test_size).select(*KEY, "split", "straddles")


def split_rows(spark: SparkSession, tables_dir: str, raw: bool = False, test_size: float = 0.2) -> DataFrame:
    """Key, split, straddles, target and the ten ratios (winsorized, or unclipped with ``raw``).

    The labelled panel is written once before the split (which counts rows per period), so every later fitting
    pass reads a small written table rather than re-running the statement pipeline.  The split only compares keys;
    rows are written again after it only with ``raw``, which joins other ratios.
    """
    with scratch(spark, keep="labelled_panel"):
        panel = stage(labelled_panel(spark, tables_dir), "labelled_panel")
    rows = prep.chronological_split(panel, test_size)
    if not raw:
        return rows
    ratios = panel_jobs.financial_ratios(spark, tables_dir)
    return stage(rows.select(*KEY, "split", "straddles", "target").join(ratios, KEY), "split_rows")


def _out(df: DataFrame) -> DataFrame:
    return df.select(*KEY, "split", *RATIOS)


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def time_series_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Expanding-window folds over the training rows (fold 0 only ever trains)."""
    train = _train(chronological_split(spark, tables_dir))
    return prep.time_folds(train, k).select(*KEY, "fold")


def median_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing ratios filled with medians of the training rows."""
    rows = split_rows(spark, tables_dir)
    medians = {c: v[0] for c, v in prep.fit_quantiles(_train(rows), RATIOS, [0.5]).items()}
    return _out(prep.fill_values(rows, medians))


def knn_imputation(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Missing ratios filled with the mean over the k nearest training rows."""
    rows = split_rows(spark, tables_dir)
    train = _train(rows)
    means = {c: v[0] for c, v in prep.fit_moments(train, RATIOS).items()}
    return _out(prep.knn_impute(rows, train, RATIOS, k, fallback=means))


def train_winsorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unclipped ratios clipped to the training rows' 1st / 99th percentiles."""
    rows = split_rows(spark, tables_dir, raw=True)
    return _out(prep.clip_columns(rows, prep.fit_quantiles(_train(rows), RATIOS, [0.01, 0.99])))


def train_range_clip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unclipped ratios clipped to the training rows' minimum and maximum."""
    rows = split_rows(spark, tables_dir, raw=True)
    return _out(prep.clip_columns(rows, prep.fit_min_max(_train(rows), RATIOS)))


def log_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log(1 + |x|) of the median-imputed ratios."""
    return prep.log_columns(median_imputation(spark, tables_dir), RATIOS)


def _scaled(spark: SparkSession, tables_dir: str, method: str) -> DataFrame:
    rows = median_imputation(spark, tables_dir)
    return prep.scale_columns(rows, prep.scaling_stats(_train(rows), RATIOS, method))


def robust_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(x - train median) / train interquartile range."""
    return _scaled(spark, tables_dir, "robust")


def standard_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(x - train mean) / train population standard deviation."""
    return _scaled(spark, tables_dir, "standard")


def minmax_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(x - train min) / train range."""
    return _scaled(spark, tables_dir, "minmax")


def fit_preprocessor(rows: DataFrame, impute: str = "knn", outliers: str = "winsorize", scaling: str = "robust"):
    return prep.Preprocessor(RATIOS, impute, outliers, scaling).fit(_train(rows))


def preprocessor_fit_transform(
    spark: SparkSession,
    tables_dir: str,
    impute: str = "knn",
    outliers: str = "winsorize",
    scaling: str = "robust",
    model_dir: str | None = None,
) -> DataFrame:
    """Fit the preprocessor on raw training ratios, save it, reload it and transform all rows
    with the reloaded copy."""
    rows = split_rows(spark, tables_dir)
    model = fit_preprocessor(rows, impute, outliers, scaling)
    path = model_dir or run_dir(spark, "preprocessor")
    model.save(spark, path)
    reloaded = prep.PreprocessorModel.load(spark, path)
    return _out(reloaded.transform(rows))


def prepare(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rows: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, prep.PreprocessorModel, str]:
    """Split, fit on train, transform both sides and write them; returns (train, test, model, folder).

    The processed rows are written in one pass partitioned by ``split``, so the train and test
    tables sit in separate folders and the neighbour search of the imputation runs once.
    ``rows`` are the split rows, if the caller has them already.
    """
    out = out_dir or run_dir(spark, "preparation_job")
    with scratch(spark):
        rows = rows or split_rows(spark, tables_dir)
        flags = rows.select("straddles").first()
        if flags and flags["straddles"]:
            log.warning("one period holds both train and test rows")
        fitted = fit_preprocessor(rows)
        processed = fitted.transform(rows).select(*KEY, "split", F.col("target").cast("int").alias("target"), *RATIOS)
        write_table(processed, f"{out}/rows", partition_by=["split"])
        fitted.save(spark, f"{out}/preprocessor")
    # The saved preprocessor has its own copy of the donors, which are gone from the panel by now.
    model = prep.PreprocessorModel.load(spark, f"{out}/preprocessor")
    written = spark.read.parquet(f"{out}/rows").select(*KEY, "split", "target", *RATIOS)
    return written.where(F.col("split") == "train"), written.where(F.col("split") == "test"), model, out


def preparation_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Processed train and test tables with the target, written separately."""
    train, test, _, _ = prepare(spark, tables_dir, out_dir)
    return train.unionByName(test)


def _prepared_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _, _, _ = prepare(spark, tables_dir)
    return train


def smote_oversampling(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Processed train rows plus synthetic minority rows until the classes balance."""
    out = resample.smote(_prepared_train(spark, tables_dir), RATIOS, k=k, seed=seed)
    return out.select(*KEY, "target", "synthetic", *RATIOS)


def adasyn_oversampling(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Processed train rows plus synthetic minority rows weighted toward hard regions."""
    out = resample.adasyn(_prepared_train(spark, tables_dir), RATIOS, k=k, seed=seed)
    return out.select(*KEY, "target", "synthetic", *RATIOS)


def random_undersampling(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Processed train rows with the majority class cut to the minority count."""
    return resample.undersample(_prepared_train(spark, tables_dir), seed).select(*KEY, "target", *RATIOS)


def smote_tomek_resampling(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """SMOTE, then removal of both rows of every opposite-class mutual nearest pair."""
    oversampled = resample.smote(_prepared_train(spark, tables_dir), RATIOS, k=k, seed=seed)
    return resample.tomek_links(oversampled, RATIOS).select(*KEY, "target", "synthetic", *RATIOS)


def ratio_panel_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each ratio's distribution in every quarter lies from the training rows, to tell when a model goes stale."""
    rows = split_rows(spark, tables_dir, raw=True)
    return drift.stability_index(rows, rows.where("split = 'train'"), RATIOS)
