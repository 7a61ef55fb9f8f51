"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.creditlens.work.dir"
#: Job and folder of each table staged within the innermost ``scratch`` block, if there is one.
_STAGED: ContextVar[list[tuple[str, str]] | None] = ContextVar("staged", default=None)


def build_session(master: str | None = None, app_name: str = "creditlens", **conf: str) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution stays on so shuffle partitions coalesce and skewed joins split at
    run time; the web UI stays off for batch runs.  Extra settings pass through ``conf``
    (dots written as ``__``, e.g. ``spark__sql__shuffle__partitions="400"``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    for key, value in conf.items():
        defaults[key.replace("__", ".")] = value
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for written tables, streaming checkpoints and lineage cuts.

    Uses ``spark.creditlens.work.dir`` when set, else the cluster's ``spark.checkpoint.dir``.
    Raises when neither is configured: a machine-local fallback would break on a cluster.
    """
    work = spark.conf.get(WORK_DIR_CONF, None)
    if work:
        return work.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or spark.creditlens.work.dir)"
        )
    return ckpt.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh sub-folder of the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/creditlens/{job}/{uuid.uuid4().hex}"


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Used before a table is scanned several times (fitting passes, neighbour searches): the
    later passes read the written rows instead of re-running the whole upstream plan, and a
    lost executor re-reads files rather than recomputing lineage.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    if (staged := _STAGED.get()) is not None:
        staged.append((job, path))
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def scratch(spark: SparkSession, keep: str | None = None) -> Iterator[None]:
    """Remove the tables that are staged within the block when it ends, so that they don't fill the disk.

    Nothing may read them later, except those staged for the job ``keep``: they stay until an enclosing block ends.
    """
    made: list[tuple[str, str]] = []
    token = _STAGED.set(made)
    try:
        yield
    finally:
        _STAGED.reset(token)
        outer = _STAGED.get()
        for job, path in made:
            if job != keep:
                folder = spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
            elif outer is not None:
                outer.append((job, path))
