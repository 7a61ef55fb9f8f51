"""Jobs over the debt registry, cheque reports and macro series."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators import combined, contagion, signals, stored
from creditlens.operators.panel import KEY, RATIOS
from creditlens.plans import panel_jobs
from creditlens.session import run_dir
from creditlens.sources import cheques, macro, registry
from creditlens.sources.statements import write_table
from creditlens.sources.tables import read_table

log = logging.getLogger(__name__)

MACRO_COLUMNS = {"usd_rate": "usd_oficial", "reserves": "reservas"}


def _parsed_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.parse_replies(read_table(spark, tables_dir, "registry_replies"))


def debt_registry_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse landed registry answers into one row per reported debt; non-200 and unreadable
    answers are written to a quarantine table with their status."""
    parsed = _parsed_replies(spark, tables_dir)
    out = out_dir or run_dir(spark, "debt_registry_parse")
    write_table(registry.quarantined(parsed), f"{out}/quarantine")
    return registry.debts(parsed).select(*registry.DEBT_COLUMNS)


def company_debt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total debt, worst situation and lender count from each debtor's latest answer."""
    parsed = _parsed_replies(spark, tables_dir)
    return signals.debt_summary(parsed, registry.debts(parsed))


def high_risk_debtors(spark: SparkSession, tables_dir: str, min_situation: int = 4) -> DataFrame:
    """Debtors whose worst current situation is ``min_situation`` or worse."""
    return company_debt_summary(spark, tables_dir).where(F.col("peor_situacion") >= min_situation)


def debtor_lookup(
    spark: SparkSession,
    tables_dir: str,
    cuit: int | None = None,
    entidad: int | None = None,
    periodo: str | None = None,
) -> DataFrame:
    """Parsed debts filtered by optional company, lending entity and month."""
    rows = registry.debts(_parsed_replies(spark, tables_dir))
    for col, value in (("cuit", cuit), ("entidad", entidad), ("periodo", periodo)):
        if value is not None:
            rows = rows.where(F.col(col) == F.lit(value))
    return rows.select(*registry.DEBT_COLUMNS)


def situation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-by-month worst situation of each debtor and whether it worsened."""
    return signals.situation_history(registry.debts(_parsed_replies(spark, tables_dir)))


def debtor_situation_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migration matrix of debt situations at each lending entity, month to month."""
    return signals.situation_transitions(registry.debts(_parsed_replies(spark, tables_dir)))


def lender_credit_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current exposure of each lending entity, with debts of debtors who are in distress elsewhere."""
    parsed = _parsed_replies(spark, tables_dir)
    return signals.lender_exposure(parsed, registry.debts(parsed), read_table(spark, tables_dir, "bank_entities"))


def lender_contagion_stress(
    spark: SparkSession, tables_dir: str, loss_limit: float = 0.3, dependence: float = 0.5
) -> DataFrame:
    """Which lenders fail, and in which round, when distressed debtors and failed lenders pull each other down."""
    parsed = _parsed_replies(spark, tables_dir)
    return contagion.lender_contagion(signals.current_debts(parsed, registry.debts(parsed)), loss_limit, dependence)


def cheque_report_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cheque report with detail count and sorted distinct causes."""
    return cheques.parse_reports(read_table(spark, tables_dir, "cheque_reports"))


def cheque_current_state(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the reports into the stored cheque table keyed by (entity, cheque number); a
    re-report replaces the stored state only when it was received later."""
    path = table_path or run_dir(spark, "cheque_current_state")
    updates = cheque_report_parse(spark, tables_dir)
    merged = stored.merge_into(
        spark, path, updates, stored.keep_latest(["codigo_entidad", "numero_cheque"], ["received_at", "report_id"])
    )
    return merged.select("codigo_entidad", "numero_cheque", *[c for c in cheques.REPORT_COLUMNS if c not in ("codigo_entidad", "numero_cheque")])


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.current_cheques(cheque_report_parse(spark, tables_dir))


def cheque_entity_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report with the trimmed catalog name of its entity (NULL when unknown)."""
    entities = read_table(spark, tables_dir, "bank_entities").select(
        "codigo_entidad", F.trim("denominacion").alias("entity_name")
    )
    reports = read_table(spark, tables_dir, "cheque_reports").select("report_id", "codigo_entidad")
    return reports.join(entities, "codigo_entidad", "left").select("report_id", "codigo_entidad", "entity_name")


def cheque_lookup(spark: SparkSession, tables_dir: str, queries: DataFrame) -> DataFrame:
    """Check a batch of (codigo_entidad, numero_cheque) pairs against the current cheques."""
    return signals.lookup_cheques(queries, _current(spark, tables_dir))


def companies_many_rejections(spark: SparkSession, tables_dir: str, more_than: int = 2) -> DataFrame:
    """Drawers with more than ``more_than`` denounced cheques and their total amount."""
    return signals.rejections_by_drawer(_current(spark, tables_dir), min_count=more_than)


def recent_rejections(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, days: int = 90
) -> DataFrame:
    """Denounced cheques per drawer processed in the ``days`` before ``as_of``."""
    return signals.recent_rejections(_current(spark, tables_dir), as_of, days)


def company_distress_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry debt and cheque signals for every listed company, with defaults."""
    parsed = _parsed_replies(spark, tables_dir)
    summary = signals.debt_summary(parsed, registry.debts(parsed))
    companies = read_table(spark, tables_dir, "companies")
    return signals.company_signals(companies, summary, _current(spark, tables_dir))


def risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-100 distress risk per company from situation, cheque-count and amount points."""
    scored = signals.with_risk(company_distress_signals(spark, tables_dir))
    return scored.select("cuit", "situation_points", "check_points", "amount_points", "riesgo")


def any_rule_distress_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distress when any of the four debt or cheque rules fires, with the rules that fired."""
    scored = signals.with_risk(company_distress_signals(spark, tables_dir))
    return signals.any_rule_target(scored, recent_rejections(spark, tables_dir))


def latest_macro_values(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Latest official dollar rate and latest reserves level, as one row."""
    return signals.latest_values(read_table(spark, tables_dir, "macro_series"), MACRO_COLUMNS, as_of)


def debt_training_table(
    spark: SparkSession,
    tables_dir: str,
    cuits: list[int] | None = None,
    include_macro: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Company signals, risk score, target (risk > 50) and latest macro values, written as a
    headered CSV.  Logs the share of distressed rows."""
    scored = signals.with_risk(company_distress_signals(spark, tables_dir))
    if cuits is not None:
        scored = scored.where(F.col("cuit").isin(list(cuits)))
    table = scored.drop("situation_points", "check_points", "amount_points").withColumn(
        "target", (F.col("riesgo") > 50).cast("int")
    )
    schema = (
        "cuit bigint, ticker string, deuda_total double, situacion int, num_entidades bigint, "
        "cheques_consultados bigint, cheques_rechazados bigint, monto_cheques_rechazados double, "
        "riesgo double, target int"
    )
    if include_macro:
        latest = latest_macro_values(spark, tables_dir).first()
        table = table.withColumns(
            {name: F.lit(latest[name]).cast("double") for name in MACRO_COLUMNS}
        )
        schema += ", usd_rate double, reserves double"
    table = table.na.fill(0)
    out = out_dir or run_dir(spark, "debt_training_table")
    write_table(table, out, fmt="csv")
    written = spark.read.schema(schema).option("header", True).csv(out)
    share = written.agg(F.avg("target")).first()[0]
    log.info("debt training table: share of target 1 = %s", share)
    return written


def combined_training_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statement ratios, registry debts, cheques and macro values of every labelled company-quarter, as known at its end.

    Written as Parquet, from which ``model_jobs.stored_features_training`` can train.
    """
    labelled = panel_jobs.event_based_target(spark, tables_dir).select(*KEY, "target")
    rows = labelled.join(panel_jobs.financial_ratios(spark, tables_dir), KEY)
    table = combined.as_known_then(
        rows,
        read_table(spark, tables_dir, "companies"),
        _parsed_replies(spark, tables_dir),
        cheque_report_parse(spark, tables_dir),
        read_table(spark, tables_dir, "macro_series"),
    )
    out = out_dir or run_dir(spark, "combined_training_table")
    write_table(table.select(*KEY, "target", *RATIOS, *combined.DEBTS, *combined.CHEQUES, *combined.MACRO), out)
    return spark.read.parquet(out)


def fx_rate_series(
    spark: SparkSession,
    tables_dir: str,
    tipo: str = "oficial",
    desde: dt.date | None = None,
    hasta: dt.date | None = None,
) -> DataFrame:
    """Daily dollar rate (latest revision per day) between two optional dates."""
    obs = date_filtered(read_table(spark, tables_dir, "macro_series"), desde, hasta)
    days = macro.latest_per_day(obs, [macro.fx_series_name(tipo)])
    return days.select("fecha", "compra", "venta", F.col("valor").alias("promedio"))


def date_filtered(obs: DataFrame, desde, hasta) -> DataFrame:
    return macro.date_range(obs, "fecha", desde, hasta)


def rate_and_aggregate_series(
    spark: SparkSession,
    tables_dir: str,
    serie: str = "badlar",
    desde: dt.date | None = None,
    hasta: dt.date | None = None,
) -> DataFrame:
    """An interest-rate or monetary-aggregate series by name (unknown names give no rows)."""
    name = (serie or "").strip().lower()
    obs = date_filtered(read_table(spark, tables_dir, "macro_series"), desde, hasta)
    if name not in macro.RATE_SERIES:
        return obs.where(F.lit(False)).select("fecha", "valor")
    return macro.latest_per_day(obs, [name]).select("fecha", "valor")


def devaluation_days(spark: SparkSession, tables_dir: str, jump: float = 0.05) -> DataFrame:
    """Days on which a dollar rate rose more than ``jump`` over its previous published day."""
    days = macro.latest_per_day(read_table(spark, tables_dir, "macro_series"), ["usd_oficial", "usd_blue"])
    days = days.where(F.col("valor").isNotNull())
    w = Window.partitionBy("series").orderBy("fecha")
    with_prev = days.select(
        "series",
        "fecha",
        F.lag("fecha").over(w).alias("prev_fecha"),
        F.lag("valor").over(w).alias("prev_valor"),
        "valor",
    ).withColumn("change", F.try_divide(F.col("valor"), F.col("prev_valor")) - 1)
    return with_prev.where(F.col("change") > jump)


def price_history_window(
    spark: SparkSession,
    tables_dir: str,
    end: dt.date | None = None,
    ticker: str | None = None,
    start: dt.date | None = None,
    days: int = 1825,
) -> DataFrame:
    """Daily bars of a ticker (all tickers when None) in [start, end); start defaults to
    ``days`` before end; end defaults to the day after the latest bar."""
    bars = read_table(spark, tables_dir, "price_bars")
    if end is None:
        end = bars.agg(F.date_add(F.max("trade_date"), 1)).first()[0]
    end_c = F.lit(end).cast("date")
    start_c = F.lit(start).cast("date") if start is not None else F.date_sub(end_c, days)
    if ticker is not None:
        bars = bars.where(F.col("ticker") == ticker)
    return bars.where((F.col("trade_date") >= start_c) & (F.col("trade_date") < end_c))
