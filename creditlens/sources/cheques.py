"""Bounced-cheque reports: flatten nested details and normalise dates and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = [
    "report_id",
    "cuit",
    "codigo_entidad",
    "numero_cheque",
    "denunciado",
    "fecha",
    "monto",
    "cantidad_detalles",
    "causales",
    "received_at",
]


def parse_date(text: F.Column) -> F.Column:
    """A date from 'YYYY-MM-DD' or 'DD/MM/YYYY' text, NULL for anything else."""
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    local = F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_timestamp(text, F.lit("dd/MM/yyyy")))
    return F.coalesce(iso, local).cast("date")


def distinct_causes(details: F.Column) -> F.Column:
    """Distinct non-empty trimmed causes, sorted by code point, joined by '; ' ('' if none)."""
    causes = F.filter(F.transform(details, lambda d: F.trim(d["causal"])), lambda c: c.isNotNull() & (c != ""))
    return F.coalesce(F.array_join(F.array_sort(F.array_distinct(causes)), "; "), F.lit(""))


def parse_reports(reports: DataFrame) -> DataFrame:
    """One row per report: denunciado NULL read as false, parsed fecha, detail count and causes."""
    return reports.select(
        "report_id",
        "cuit",
        "codigo_entidad",
        "numero_cheque",
        F.coalesce("denunciado", F.lit(False)).alias("denunciado"),
        parse_date(F.col("fecha_procesamiento")).alias("fecha"),
        "monto",
        F.coalesce(F.size("detalles"), F.lit(0)).cast("int").alias("cantidad_detalles"),
        distinct_causes(F.col("detalles")).alias("causales"),
        "received_at",
    )
