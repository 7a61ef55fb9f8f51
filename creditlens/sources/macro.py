"""Daily macro and FX series with revisions: pick the latest published value per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FX_SERIES = {"oficial": "usd_oficial"}
RATE_SERIES = ["badlar", "tna", "tea", "tm20", "m1", "m2", "m3"]


def latest_per_day(obs: DataFrame, series: list[str] | None = None) -> DataFrame:
    """One row per (series, fecha): the observation with the latest ``published_at``
    (ties: larger ``obs_id``), plus ``revisions`` = further rows of that day."""
    if series is not None:
        obs = obs.where(F.col("series").isin(series))
    order = F.struct("published_at", "obs_id")
    picked = obs.groupBy("series", "fecha").agg(
        F.max_by(F.struct("obs_id", "compra", "venta", "valor", "published_at"), order).alias("o"),
        (F.count(F.lit(1)) - 1).alias("revisions"),
    )
    return picked.select("series", "fecha", "o.*", "revisions")


def date_range(df: DataFrame, column: str, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """Inclusive [start, end] filter on a date column, each bound optional (pushed to the scan)."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end).cast("date"))
    return df


def fx_series_name(tipo: str | None) -> str:
    """Series used for a requested dollar rate kind: the official one for every kind,
    'blue' and unknown kinds included (the blue rate has no reliable published series)."""
    return FX_SERIES.get((tipo or "oficial").lower(), FX_SERIES["oficial"])
