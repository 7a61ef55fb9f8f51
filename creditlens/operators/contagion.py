"""How distressed debts bring down lenders, whose withdrawal brings down further debtors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import rule
from creditlens.session import stage


def lender_contagion(debts: DataFrame, loss_limit: float = 0.3, dependence: float = 0.5, distressed_from: int = 4) -> DataFrame:
    """The round in which each lender fails, and what distressed debtors owe it at the start and at the end.

    ``debts`` has ``cuit``, ``entidad``, ``deuda`` and ``situacion``. A lender fails once distressed debtors owe it more than
    ``loss_limit`` of its debts; then debtors that owe failed lenders more than ``dependence`` of theirs become distressed.
    Both only ever grow, so the failed lenders alone tell who is distressed. Each round is one pass over the written loans,
    one row per debtor and lender.
    """
    debtor, lender = Window.partitionBy("cuit"), ["entidad"]
    loans = debts.groupBy("cuit", "entidad").agg(
        F.sum(F.coalesce("deuda", F.lit(0.0))).alias("debt"), F.max(rule(F.col("situacion") >= distressed_from)).alias("bad")
    )
    loans = stage(loans.select("cuit", "entidad", "debt", F.max("bad").over(debtor).alias("bad"), F.sum("debt").over(debtor).alias("owed")), "loans")
    owed_by = lambda distressed: F.sum(F.when(distressed, F.col("debt")).otherwise(0.0))
    start = loans.groupBy(*lender).agg(F.sum("debt").alias("total_debt"), owed_by(F.col("bad")).alias("initial_distressed_debt"))
    state = start.withColumn("final_distressed_debt", F.col("initial_distressed_debt")).withColumn("failed_round", F.lit(None).cast("int"))
    number = 0
    while True:
        number += 1
        fails = F.col("failed_round").isNull() & (F.col("final_distressed_debt") > loss_limit * F.col("total_debt"))
        state = stage(state.withColumn("failed_round", F.when(fails, number).otherwise(F.col("failed_round"))), "lenders")
        if state.where(F.col("failed_round") == number).isEmpty():
            break
        exposed = loans.join(state.select("entidad", "failed_round"), "entidad")
        lost = F.sum(F.when(F.col("failed_round").isNotNull(), F.col("debt")).otherwise(0.0)).over(debtor)
        now = exposed.withColumn("distressed", F.col("bad") | (lost > dependence * F.col("owed")))
        state = state.drop("final_distressed_debt").join(
            now.groupBy(*lender).agg(owed_by(F.col("distressed")).alias("final_distressed_debt")), "entidad"
        )
    return state.select("entidad", "failed_round", "total_debt", "initial_distressed_debt", "final_distressed_debt")
