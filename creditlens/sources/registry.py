"""Landed debt-registry answers (HTTP status + JSON body) -> one row per reported debt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = (
    "STRUCT<status: INT, results: ARRAY<STRUCT<identificacion: BIGINT, codigoEntidad: INT, "
    "situacionDeuda: INT, montoDeuda: DOUBLE, periodo: STRING>>>"
)
DEBT_COLUMNS = ["reply_id", "cuit", "entidad", "situacion", "deuda", "periodo", "requested_at"]


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replies with the parsed ``results`` array (NULL when the body is unreadable) and a
    ``readable`` flag: status 200 and a JSON body holding a results array."""
    parsed = replies.withColumn("_doc", F.from_json("body", REPLY_SCHEMA, {"mode": "PERMISSIVE"}))
    return parsed.select(
        "reply_id",
        "cuit",
        "requested_at",
        "http_status",
        F.col("_doc.results").alias("results"),
        ((F.col("http_status") == 200) & F.col("_doc.results").isNotNull()).alias("readable"),
    )


def debts(parsed: DataFrame) -> DataFrame:
    """One row per element of ``results`` of the readable replies (repeats kept)."""
    return (
        parsed.where("readable")
        .select("reply_id", "requested_at", F.explode("results").alias("r"))
        .select(
            "reply_id",
            F.col("r.identificacion").alias("cuit"),
            F.col("r.codigoEntidad").alias("entidad"),
            F.col("r.situacionDeuda").alias("situacion"),
            F.col("r.montoDeuda").alias("deuda"),
            F.col("r.periodo").alias("periodo"),
            "requested_at",
        )
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Replies set aside: another status than 200 or a body that does not parse."""
    return parsed.where(~F.col("readable")).select(
        "reply_id",
        "cuit",
        "requested_at",
        "http_status",
        F.when(F.col("http_status") != 200, F.lit("status")).otherwise(F.lit("unreadable")).alias("reason"),
    )
