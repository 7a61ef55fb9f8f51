"""Fixed schemas of the raw input tables and a reader that applies them.

Reading with an explicit schema skips inference, keeps types stable across files, and lets
the parquet scan prune to the columns a job actually selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "statement_lines": (
        "line_id BIGINT, ticker STRING, period STRING, statement_type STRING, account STRING, "
        "value DOUBLE, source STRING, loaded_at TIMESTAMP_NTZ"
    ),
    "companies": "ticker STRING, cuit BIGINT, name STRING, sector STRING, panel STRING, listed_on DATE",
    "bank_entities": "codigo_entidad INT, denominacion STRING",
    "registry_replies": (
        "reply_id BIGINT, cuit BIGINT, requested_at TIMESTAMP_NTZ, http_status INT, body STRING"
    ),
    "cheque_reports": (
        "report_id BIGINT, cuit BIGINT, codigo_entidad INT, numero_cheque BIGINT, denunciado BOOLEAN, "
        "fecha_procesamiento STRING, denominacion_entidad STRING, monto DOUBLE, "
        "detalles ARRAY<STRUCT<sucursal: BIGINT, numero_cuenta: BIGINT, causal: STRING>>, "
        "received_at TIMESTAMP_NTZ"
    ),
    "macro_series": (
        "obs_id BIGINT, series STRING, fecha DATE, compra DOUBLE, venta DOUBLE, valor DOUBLE, "
        "published_at TIMESTAMP_NTZ"
    ),
    "web_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "vendor_facts": (
        "fact_id BIGINT, ticker STRING, statement STRING, field STRING, as_of DATE, value DOUBLE"
    ),
    "price_bars": (
        "bar_id BIGINT, ticker STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, "
        "close DOUBLE, volume BIGINT"
    ),
    "credit_events": (
        "event_id BIGINT, ticker STRING, event_date DATE, event_type STRING, note STRING, "
        "reported_at TIMESTAMP_NTZ"
    ),
    "fetch_log": (
        "attempt_id BIGINT, ticker STRING, period STRING, status STRING, message STRING, "
        "attempted_at TIMESTAMP_NTZ"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None):
    """Open the same table as a streaming source (new files in the folder become new rows)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(tables_dir, name))
