"""Structured Streaming jobs that keep tables current as raw rows arrive.

Each job reads a raw table as a file stream, keeps its state either in Spark's state store
(streaming aggregations) or in versioned tables on shared storage written from
``foreachBatch``.  Versions are numbered by micro-batch id, so a batch replayed after a
restart from the checkpoint finds its version already written and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.functions.accounts import PANEL_ACCOUNTS
from creditlens.operators import stored
from creditlens.operators.cumulative import running_totals
from creditlens.operators.panel import KEY, canonical_lines
from creditlens.sources.tables import SCHEMAS


def stream_source(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a streaming source.

    New files ``<name>*.parquet`` dropped into the folder become new rows, as do new files inside
    folders of such a name, which is how Spark writes a table.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")


def run_to_end(query: StreamingQuery) -> None:
    """Block until everything available has been processed, then stop (batch-style runs)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ cheque alerts

CHEQUE_KEY = ["codigo_entidad", "numero_cheque"]


def _cheque_batch(state_dir: str):
    cheques_path, drawers_path = f"{state_dir}/cheques", f"{state_dir}/drawers"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if stored.has_version(spark, drawers_path, batch_id + 1):
            return
        reports = batch.select(
            *CHEQUE_KEY,
            "cuit",
            "report_id",
            "received_at",
            F.coalesce("denunciado", F.lit(False)).alias("denunciado"),
            "monto",
        ).dropDuplicates(["report_id"])
        known = stored.read_version(spark, cheques_path, batch_id)
        drawers = stored.read_version(spark, drawers_path, batch_id)
        if known is None:
            known = spark.createDataFrame([], "codigo_entidad int, numero_cheque bigint, cuit bigint, report_id bigint, received_at timestamp_ntz, denunciado boolean, monto double")
        if drawers is None:
            drawers = spark.createDataFrame([], "cuit bigint, denounced bigint, amount double, first_alert_at timestamp_ntz")
        prior = known.select(
            *CHEQUE_KEY,
            F.col("denunciado").alias("_pd"),
            F.col("monto").alias("_pm"),
            F.struct("received_at", "report_id").alias("_pt"),
        )
        # only reports newer than the stored state of their cheque change anything
        fresh = reports.join(prior, CHEQUE_KEY, "left").where(
            F.col("_pt").isNull() | (F.struct("received_at", "report_id") > F.col("_pt"))
        )
        per_cheque = Window.partitionBy(*CHEQUE_KEY).orderBy("received_at", "report_id")
        first_fresh = F.lag("report_id").over(per_cheque).isNull()
        was = F.coalesce(F.when(first_fresh, F.col("_pd")).otherwise(F.lag("denunciado").over(per_cheque)), F.lit(False))
        was_amount = F.when(first_fresh, F.col("_pm")).otherwise(F.lag("monto").over(per_cheque))
        now_amount = F.when(F.col("denunciado"), F.coalesce("monto", F.lit(0.0))).otherwise(F.lit(0.0))
        old_amount = F.when(was, F.coalesce(was_amount, F.lit(0.0))).otherwise(F.lit(0.0))
        deltas = fresh.select(
            "cuit",
            "received_at",
            "report_id",
            (F.col("denunciado").cast("int") - was.cast("int")).cast("long").alias("dc"),
            (now_amount - old_amount).alias("da"),
        )
        base = drawers.select("cuit", F.col("denounced").alias("_c0"), F.col("amount").alias("_a0"), F.col("first_alert_at").alias("_f0"))
        walked = running_totals(deltas, ["cuit"], ["received_at", "report_id"], ["dc"]).join(base, "cuit", "left")
        level = F.coalesce("_c0", F.lit(0)) + F.col("dc_cum")
        touched = walked.groupBy("cuit").agg(
            F.sum("dc").alias("_dc"),
            F.sum("da").alias("_da"),
            F.min(F.when(level > 2, F.struct("received_at", "report_id"))).alias("_cross"),
            F.first("_c0").alias("_c0"),
            F.first("_a0").alias("_a0"),
            F.first("_f0").alias("_f0"),
        )
        updated = touched.select(
            "cuit",
            (F.coalesce("_c0", F.lit(0)) + F.col("_dc")).cast("bigint").alias("denounced"),
            (F.coalesce("_a0", F.lit(0.0)) + F.col("_da")).alias("amount"),
            F.coalesce("_f0", F.col("_cross.received_at")).alias("first_alert_at"),
        )
        new_drawers = drawers.join(updated.select("cuit"), "cuit", "left_anti").unionByName(updated)
        latest = stored.keep_latest(CHEQUE_KEY, ["received_at", "report_id"])(known, reports.select(*known.columns))
        stored.write_version(spark, cheques_path, batch_id + 1, latest)
        stored.write_version(spark, drawers_path, batch_id + 1, new_drawers)

    return apply


def cheque_alerts(spark: SparkSession, tables_dir: str, state_dir: str, checkpoint: str) -> DataFrame:
    """Per drawer: denounced cheques (current state), their amount and when the count first
    exceeded two, maintained from the cheque-report stream."""
    source = stream_source(spark, tables_dir, "cheque_reports")
    query = (
        source.writeStream.foreachBatch(_cheque_batch(state_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return stored.read_current(spark, f"{state_dir}/drawers")


# ------------------------------------------------------------------ macro series


def _replace_by_key(path: str, keys: list[str]):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if stored.has_version(spark, path, batch_id + 1):
            return
        current = stored.read_version(spark, path, batch_id)
        merged = batch if current is None else current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        stored.write_version(spark, path, batch_id + 1, merged)

    return apply


def macro_latest(spark: SparkSession, tables_dir: str, state_dir: str, checkpoint: str) -> DataFrame:
    """Latest revised value of every macro series, from the observation stream."""
    source = stream_source(spark, tables_dir, "macro_series")
    days = source.groupBy("series", "fecha").agg(
        F.max_by("valor", F.struct("published_at", "obs_id")).alias("valor"),
        (F.count(F.lit(1)) - 1).alias("revisions"),
    )
    query = (
        days.writeStream.outputMode("update")
        .foreachBatch(_replace_by_key(f"{state_dir}/days", ["series", "fecha"]))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    table = stored.read_current(spark, f"{state_dir}/days")
    latest = table.where(F.col("valor").isNotNull()).groupBy("series").agg(
        F.max_by(F.struct("fecha", "valor", "revisions"), "fecha").alias("d")
    )
    return latest.select("series", "d.fecha", "d.valor", F.col("d.revisions").cast("bigint").alias("revisions"))


# ------------------------------------------------------------------ statement panel


def panel_ingest(spark: SparkSession, tables_dir: str, state_dir: str, checkpoint: str) -> DataFrame:
    """The company-quarter panel kept current from the statement-line stream: each cell is
    the first non-null value in line order, so copies change nothing and a late line with a
    smaller id replaces the cell."""
    lines = canonical_lines(stream_source(spark, tables_dir, "statement_lines")).where(F.col("value").isNotNull())
    cells = [F.min_by("value", F.when(F.col("account") == a, F.col("line_id"))).alias(a) for a in PANEL_ACCOUNTS]
    panel = lines.groupBy(*KEY).agg(*cells)
    query = (
        panel.writeStream.outputMode("update")
        .foreachBatch(_replace_by_key(f"{state_dir}/panel", KEY))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return stored.read_current(spark, f"{state_dir}/panel").select(*KEY, *PANEL_ACCOUNTS)
