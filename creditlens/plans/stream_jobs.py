"""Streaming jobs run to the end of the available input, returning the maintained table.

State and checkpoints live under a run folder on the shared storage; pass the same
``state_dir`` and ``checkpoint`` again to resume after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.session import run_dir
from creditlens.streaming import incremental


def _dirs(spark: SparkSession, job: str, state_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = run_dir(spark, job) if state_dir is None or checkpoint is None else None
    return state_dir or f"{base}/state", checkpoint or f"{base}/checkpoint"


def cheque_alert_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Per drawer: denounced cheque count, amount and first time the count exceeded two."""
    state, ckpt = _dirs(spark, "cheque_alert_stream", state_dir, checkpoint)
    return incremental.cheque_alerts(spark, tables_dir, state, ckpt)


def macro_latest_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Latest revised value of each macro series."""
    state, ckpt = _dirs(spark, "macro_latest_stream", state_dir, checkpoint)
    return incremental.macro_latest(spark, tables_dir, state, ckpt)


def panel_streaming_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """The company-quarter panel maintained from the statement-line stream."""
    state, ckpt = _dirs(spark, "panel_streaming_ingest", state_dir, checkpoint)
    return incremental.panel_ingest(spark, tables_dir, state, ckpt)
