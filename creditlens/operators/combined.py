"""Joins debts, cheques and macro values to company-quarters as they were known at each quarter's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.accounts import clean_ticker
from creditlens.functions.arithmetic import nan_to_null
from creditlens.functions.periods import quarter_number, quarter_of
from creditlens.operators.point_in_time import holds_at, until_next

MACRO = {"usd_rate": "usd_oficial", "badlar": "badlar", "reserves": "reservas"}
DEBTS = ["deuda_total", "peor_situacion", "num_entidades"]
CHEQUES = ["cheques_rechazados", "monto_cheques_rechazados"]


def debt_states(parsed: DataFrame) -> DataFrame:
    """What each debtor's latest readable reply said, with the quarters ``known`` and ``until`` between which it was the latest."""
    of = lambda field: F.transform("results", lambda r: r[field])
    total = F.aggregate(of("montoDeuda"), F.lit(0.0), lambda a, b: a + F.coalesce(b, F.lit(0.0)))
    lenders = F.size(F.array_distinct(F.array_compact(of("codigoEntidad")))).cast("long")
    summary = F.struct(total.alias("deuda_total"), F.array_max(of("situacionDeuda")).alias("peor_situacion"), lenders.alias("num_entidades"))
    replies = parsed.where("readable and cuit is not null and requested_at is not null")
    latest = replies.groupBy("cuit", quarter_of("requested_at").alias("known")).agg(F.max_by(summary, F.struct("requested_at", "reply_id")).alias("debt"))
    return until_next(latest, ["cuit"])


def cheque_states(reports: DataFrame) -> DataFrame:
    """Denounced cheques of each drawer: how many, and their amount, for every span of quarters in which they stood so."""
    cheque = ["codigo_entidad", "numero_cheque"]
    latest = reports.where("received_at is not null").groupBy(*cheque, quarter_of("received_at").alias("known")).agg(
        F.max_by(F.struct("cuit", "denunciado", "monto"), F.struct("received_at", "report_id")).alias("state")
    )
    spans = until_next(latest, cheque).where("state.denunciado and state.cuit is not null")
    # Cheques of the same span are added up first, so a drawer has few rows to join however many cheques it wrote.
    return spans.groupBy(F.col("state.cuit").alias("cuit"), "known", "until").agg(F.count("*").alias("cheques"), F.sum("state.monto").alias("amount"))


def macro_states(series: DataFrame, names: dict[str, str]) -> DataFrame:
    """The newest value of each series, one column each, from the quarter ``known`` to before ``until``.

    The newest is that of the latest day published until then, in its latest revision.
    """
    usable = series.withColumn("valor", nan_to_null("valor")).where("valor is not null and fecha is not null and published_at is not null")
    newest = lambda s: F.max(F.when(F.col("series") == s, F.struct("fecha", "published_at", "obs_id", "valor")))
    published = usable.where(F.col("series").isin(list(names.values()))).groupBy(quarter_of("published_at").alias("known")).agg(*[newest(s).alias(c) for c, s in names.items()])
    so_far = Window.orderBy("known")  # one row a quarter
    return until_next(published.select("known", *[F.max(c).over(so_far)["valor"].alias(c) for c in names]), [])


def as_known_then(rows: DataFrame, companies: DataFrame, parsed: DataFrame, reports: DataFrame, series: DataFrame) -> DataFrame:
    """``rows``, one per ``ticker`` and ``period``, with debts, cheques and macro values known at the end of each quarter.

    Companies without a tax number have no debts and cheques (null), and malformed periods have none of the new columns.
    ``parsed`` are parsed registry replies, ``reports`` parsed cheque reports.
    """
    cuits = companies.groupBy(clean_ticker("ticker").alias("ticker")).agg(F.min("cuit").alias("cuit"))
    rows = rows.join(cuits, "ticker", "left").withColumn("quarter", quarter_number())

    then = holds_at(F.col("r.quarter"), F.col("s.known"), F.col("s.until"))
    same = (F.col("r.cuit") == F.col("s.cuit")) & then
    rows = rows.alias("r").join(debt_states(parsed).alias("s"), same, "left").select("r.*", *[F.col(f"s.debt.{c}").alias(c) for c in DEBTS])
    quarters = rows.where("cuit is not null and quarter is not null").select("cuit", "quarter").distinct()
    cheques = quarters.alias("r").join(cheque_states(reports).alias("s"), same, "left").groupBy("r.cuit", "r.quarter").agg(
        F.coalesce(F.sum("cheques"), F.lit(0)).alias(CHEQUES[0]), F.coalesce(F.sum("amount"), F.lit(0.0)).alias(CHEQUES[1])
    )
    rows = rows.join(cheques, ["cuit", "quarter"], "left")
    # At most one row a quarter, so the table to compare with is small.
    return rows.alias("r").join(F.broadcast(macro_states(series, MACRO)).alias("s"), then, "left").select("r.*", *[f"s.{c}" for c in MACRO]).drop("cuit", "quarter")
