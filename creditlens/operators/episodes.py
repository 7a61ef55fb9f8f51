"""Spells of distress from onset to recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.periods import quarter_number

CAUSES = ["has_event", "negative_equity", "loss_run"]


def distress_episodes(labelled: DataFrame) -> DataFrame:
    """One row per longest run of distressed rows of a company, with causes, length and recovery.

    Only healthy rows end a run; quarters without a row don't, and malformed periods are ignored. All rows of a run
    have the same number of healthy rows before them.
    """
    rows = labelled.withColumn("quarter", quarter_number()).where("quarter is not null")
    history = Window.partitionBy("ticker").orderBy("quarter")
    runs = rows.withColumn("run", F.count_if(F.col("target") == 0).over(history)).withColumn("next", F.lead("period").over(history))
    episodes = runs.where("target = 1").groupBy("ticker", "run").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        (F.max("quarter") - F.min("quarter") + 1).cast("int").alias("quarters"),
        F.max_by("next", "quarter").alias("recovered_period"),
        F.array_compact(F.array(*[F.when(F.bool_or(c), F.lit(c)) for c in CAUSES])).alias("causes"),
    )
    relapse = F.row_number().over(Window.partitionBy("ticker").orderBy("run")) > 1
    return episodes.withColumn("relapse", relapse).drop("run")
