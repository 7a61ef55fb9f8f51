"""Debt and cheque signals per company, the rule-based risk score and its targets.

"Latest per key" steps use ``max_by`` over a (time, id) struct: it is partially aggregated
before the shuffle, so a debtor queried thousands of times costs one row per map partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import scoring
from creditlens.functions.arithmetic import rule
from creditlens.sources.cheques import REPORT_COLUMNS


def debt_summary(parsed: DataFrame, debt_rows: DataFrame) -> DataFrame:
    """Per cuit, the latest readable reply only: total debt, worst situation, lenders."""
    latest = (
        parsed.where("readable")
        .groupBy("cuit")
        .agg(F.max_by("reply_id", F.struct("requested_at", "reply_id")).alias("reply_id"))
    )
    rows = debt_rows.drop("cuit").join(latest, "reply_id")
    return rows.groupBy("cuit").agg(
        F.coalesce(F.sum("deuda"), F.lit(0.0)).alias("deuda_total"),
        F.max("situacion").cast("int").alias("peor_situacion"),
        F.count_distinct("entidad").alias("num_entidades"),
    )


def situation_history(debt_rows: DataFrame) -> DataFrame:
    """Per (cuit, periodo): worst situation over all replies, total debt of the latest reply
    of that month, and whether the worst situation rose since the previous month present."""
    per_reply = debt_rows.groupBy("cuit", "periodo", "reply_id", "requested_at").agg(
        F.max("situacion").alias("_worst"), F.sum("deuda").alias("_debt")
    )
    monthly = per_reply.groupBy("cuit", "periodo").agg(
        F.max("_worst").cast("int").alias("worst"),
        F.coalesce(F.max_by("_debt", F.struct("requested_at", "reply_id")), F.lit(0.0)).alias("total_debt"),
    )
    prev = F.lag("worst").over(Window.partitionBy("cuit").orderBy("periodo"))
    return monthly.withColumn("worsened", rule(F.col("worst") > prev))


def situation_transitions(debt_rows: DataFrame) -> DataFrame:
    """How often debtors of each lender moved from one situation to the next month's, and the share of all moves from there.

    A month's state is the worst situation of any answer; months without an answer are skipped.
    """
    pair = ["cuit", "entidad"]
    known = debt_rows.dropna(subset=[*pair, "situacion", "periodo"])
    states = known.groupBy(*pair, "periodo").agg(F.max("situacion").cast("int").alias("to_situacion"))
    before = F.lag("to_situacion").over(Window.partitionBy(*pair).orderBy("periodo"))
    moves = states.withColumn("from_situacion", before).where(F.col("from_situacion").isNotNull())
    counted = moves.groupBy("entidad", "from_situacion", "to_situacion").agg(F.count("*").alias("transitions"))
    leaving = F.sum("transitions").over(Window.partitionBy("entidad", "from_situacion"))
    return counted.withColumn("share", F.col("transitions") / leaving)


def current_debts(parsed: DataFrame, debt_rows: DataFrame) -> DataFrame:
    """Debts with a debtor and a lender, from each debtor's latest readable reply."""
    latest = parsed.where("readable").groupBy("cuit").agg(F.max_by("reply_id", F.struct("requested_at", "reply_id")).alias("reply_id"))
    return debt_rows.dropna(subset=["cuit", "entidad"]).join(latest.select("reply_id"), "reply_id")


def lender_exposure(parsed: DataFrame, debt_rows: DataFrame, entities: DataFrame, distressed_from: int = 4) -> DataFrame:
    """Each lender's current debts: in total, in distress, and sound here while the debtor is in distress elsewhere."""
    debts = current_debts(parsed, debt_rows).select("cuit", "entidad", F.coalesce("deuda", F.lit(0.0)).alias("debt"), rule(F.col("situacion") >= distressed_from).alias("distressed"))
    # A debtor is in distress elsewhere if the first or last of its distressed lenders is another one.
    troubled, debtor = F.when(F.col("distressed"), F.col("entidad")), Window.partitionBy("cuit")
    elsewhere = rule((F.min(troubled).over(debtor) != F.col("entidad")) | (F.max(troubled).over(debtor) != F.col("entidad")))
    debts = debts.withColumn("hidden", ~F.col("distressed") & elsewhere)
    per_debtor = debts.groupBy("entidad", "cuit").agg(
        F.sum("debt").alias("debt"), *[F.sum(F.when(F.col(c), F.col("debt")).otherwise(0.0)).alias(c) for c in ("distressed", "hidden")]
    )
    lenders = per_debtor.groupBy("entidad").agg(
        F.count("*").alias("debtors"), F.sum("debt").alias("total_debt"), F.sum("distressed").alias("distressed_debt"),
        F.sum("hidden").alias("hidden_debt"), F.max("debt").alias("largest"),
    )
    names = entities.groupBy(F.col("codigo_entidad").alias("entidad")).agg(F.min(F.trim("denominacion")).alias("entity_name"))
    return lenders.join(names, "entidad", "left").select(
        "entidad", "entity_name", "debtors", "total_debt", "distressed_debt", "hidden_debt", F.try_divide("largest", "total_debt").alias("top_debtor_share")
    )


def current_cheques(reports: DataFrame) -> DataFrame:
    """One row per cheque (codigo_entidad, numero_cheque): its latest parsed report."""
    cols = [c for c in REPORT_COLUMNS if c not in ("codigo_entidad", "numero_cheque")]
    latest = reports.groupBy("codigo_entidad", "numero_cheque").agg(
        F.max_by(F.struct(*cols), F.struct("received_at", "report_id")).alias("r")
    )
    return latest.select("codigo_entidad", "numero_cheque", *[F.col("r." + c).alias(c) for c in cols])


def lookup_cheques(queries: DataFrame, current: DataFrame) -> DataFrame:
    """Each distinct (codigo_entidad, numero_cheque) query: reported? denounced?"""
    q = queries.select("codigo_entidad", "numero_cheque").distinct()
    state = current.select("codigo_entidad", "numero_cheque", F.lit(True).alias("reported"), "denunciado")
    return q.join(state, ["codigo_entidad", "numero_cheque"], "left").select(
        "codigo_entidad",
        "numero_cheque",
        F.coalesce("reported", F.lit(False)).alias("reported"),
        F.coalesce("denunciado", F.lit(False)).alias("denunciado"),
    )


def rejections_by_drawer(current: DataFrame, min_count: int = 0) -> DataFrame:
    """Denounced current cheques per cuit: count and total non-null amount."""
    out = (
        current.where("denunciado")
        .groupBy("cuit")
        .agg(F.count(F.lit(1)).alias("rejected"), F.coalesce(F.sum("monto"), F.lit(0.0)).alias("amount"))
    )
    return out.where(F.col("rejected") > min_count) if min_count else out


def recent_rejections(current: DataFrame, as_of: dt.date | None = None, days: int = 90) -> DataFrame:
    """Denounced current cheques processed in (as_of - days, as_of] per cuit.

    ``as_of`` defaults to the latest processing date among the current cheques.
    """
    if as_of is None:
        as_of = current.agg(F.max("fecha")).first()[0]
    if as_of is None:
        return current.sparkSession.createDataFrame([], "cuit bigint, rejected_recent bigint, amount_recent double")
    end = F.lit(as_of).cast("date")
    window = (F.col("fecha") > F.date_sub(end, days)) & (F.col("fecha") <= end)
    return (
        current.where(F.col("denunciado") & window)
        .groupBy("cuit")
        .agg(
            F.count(F.lit(1)).alias("rejected_recent"),
            F.coalesce(F.sum("monto"), F.lit(0.0)).alias("amount_recent"),
        )
    )


def company_signals(companies: DataFrame, summary: DataFrame, current: DataFrame) -> DataFrame:
    """One row per company: registry debt and cheque signals, with neutral defaults."""
    cheques = current.groupBy("cuit").agg(
        F.count(F.lit(1)).alias("cheques_consultados"),
        F.count(F.when(F.col("denunciado"), 1)).alias("cheques_rechazados"),
        F.sum(F.when(F.col("denunciado"), F.col("monto"))).alias("monto_cheques_rechazados"),
    )
    return (
        companies.select("cuit", "ticker")
        .join(summary, "cuit", "left")
        .join(cheques, "cuit", "left")
        .select(
            "cuit",
            "ticker",
            F.coalesce("deuda_total", F.lit(0.0)).alias("deuda_total"),
            F.coalesce("peor_situacion", F.lit(1)).cast("int").alias("situacion"),
            F.coalesce("num_entidades", F.lit(0)).cast("bigint").alias("num_entidades"),
            F.coalesce("cheques_consultados", F.lit(0)).cast("bigint").alias("cheques_consultados"),
            F.coalesce("cheques_rechazados", F.lit(0)).cast("bigint").alias("cheques_rechazados"),
            F.coalesce("monto_cheques_rechazados", F.lit(0.0)).alias("monto_cheques_rechazados"),
        )
    )


def with_risk(signals: DataFrame) -> DataFrame:
    """Add situation, check and amount points and the capped weighted ``riesgo``."""
    a = scoring.situation_points("situacion")
    b = scoring.check_points("cheques_rechazados")
    c = scoring.amount_points("monto_cheques_rechazados")
    return (
        signals.withColumn("situation_points", a)
        .withColumn("check_points", b)
        .withColumn("amount_points", c)
        .withColumn(
            "riesgo", scoring.risk_score(F.col("situation_points"), F.col("check_points"), F.col("amount_points"))
        )
    )


ANY_RULES = ["high_risk", "bad_situation", "recent_checks", "big_amount"]


def any_rule_target(scored: DataFrame, recent: DataFrame) -> DataFrame:
    """Distress when any debt or cheque rule fires, with the names of those that fired."""
    joined = scored.join(recent.select("cuit", "rejected_recent"), "cuit", "left")
    preds = {
        "high_risk": rule(F.col("riesgo") > 50),
        "bad_situation": rule(F.col("situacion") >= 4),
        "recent_checks": rule(F.col("rejected_recent") > 3),
        "big_amount": rule(F.col("monto_cheques_rechazados") > 1e7),
    }
    fired = F.filter(F.array(*[F.when(preds[n], F.lit(n)) for n in ANY_RULES]), lambda x: x.isNotNull())
    anything = preds["high_risk"] | preds["bad_situation"] | preds["recent_checks"] | preds["big_amount"]
    return joined.select("cuit", anything.cast("int").alias("target"), fired.alias("reasons"))


def latest_values(obs: DataFrame, names: dict[str, str], as_of: dt.date | None = None) -> DataFrame:
    """One row, one column per requested series: the value at its latest non-null day
    (latest revision of that day).  ``names`` maps output column -> series."""
    rows = obs.where(F.col("valor").isNotNull() & F.col("series").isin(list(names.values())))
    if as_of is not None:
        rows = rows.where(F.col("fecha") <= F.lit(as_of).cast("date"))
    order = F.struct("fecha", "published_at", "obs_id")
    return rows.agg(
        *[
            F.max_by(F.col("valor"), F.when(F.col("series") == s, order)).alias(col)
            for col, s in names.items()
        ]
    )
