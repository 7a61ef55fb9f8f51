"""Exact and approximate quantiles that never hold a whole column in one task.

Exact quantiles use linear interpolation between order statistics at position q*(n-1),
like ``percentile``/``median``.  Spark's exact ``percentile`` keeps every distinct value of
a group in one task's memory; over a whole panel that group is the entire column.  Here the
order statistics are found by rank instead:

1. range-shuffle the long (key, value) rows, with a hash tie-break so a value repeated by a
   third of the rows still spreads over many partitions, and write them: the next two steps
   must see the same partitions, and a range shuffle planned twice samples its bounds twice;
2. count rows per (partition, key) - at most partitions + keys rows - and turn the counts
   into running offsets with a window over that small table;
3. rank = offset + position inside the partition; keep only the rows at the needed ranks.

Quantiles of whole columns need no such shuffle: approximate quantiles enclose each wanted place, and only the few
values between them are counted and ranked.

Approximate quantiles use ``percentile_approx`` (Greenwald-Khanna, rank error 1/accuracy).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import stage

#: Share of the rows by which the approximate quantiles may miss that enclose an exact one.
ENCLOSING_ERROR = 0.001


def unpivot_values(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "ratio") -> DataFrame:
    """Wide columns -> long ``keys + (name, value)`` rows, NULL values dropped."""
    long = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(keys), list(cols), name, "value"
    )
    return long.where(F.col("value").isNotNull())


def rank_within(long_df: DataFrame, keys: Sequence[str], value: str = "value", partitions: int | None = None) -> DataFrame:
    """Add ``_rank`` (0-based position of ``value`` in ascending order within ``keys``)."""
    spark = long_df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    staged = stage(
        long_df.withColumn("_tb", F.xxhash64(*[F.col(c) for c in long_df.columns]))
        .repartitionByRange(n_parts, *keys, value, "_tb")
        .sortWithinPartitions(*keys, value, "_tb")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "ranks",
    )
    counts = staged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        staged.join(offsets.select("_pid", *keys, "_off", "_m0"), ["_pid", *keys])
        .withColumn("_rank", F.col("_off") + F.col("_mid") - F.col("_m0"))
        .drop("_tb", "_pid", "_mid", "_off", "_m0")
    )


def exact_quantiles(
    long_df: DataFrame,
    keys: Sequence[str],
    probs: dict[str, float],
    value: str = "value",
    partitions: int | None = None,
) -> DataFrame:
    """``keys`` + one column per entry of ``probs`` (name -> q) + ``n``; exact, interpolated.

    Keys without values are absent; callers left-join onto their own key list.
    """
    keys = list(keys)
    ranked = rank_within(long_df.select(*keys, value), keys, value, partitions)
    sizes = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    wanted = []
    for name, q in probs.items():
        pos = F.lit(float(q)) * (F.col("n") - 1)
        wanted.append(
            sizes.select(
                *keys,
                "n",
                F.lit(name).alias("_q"),
                (pos - F.floor(pos)).alias("_frac"),
                F.floor(pos).cast("long").alias("_lo"),
                F.ceil(pos).cast("long").alias("_hi"),
            )
        )
    targets = wanted[0]
    for extra in wanted[1:]:
        targets = targets.unionByName(extra)
    needed = targets.select(*keys, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_rank")).distinct()
    picked = ranked.join(needed, [*keys, "_rank"]).groupBy(*keys, "_rank").agg(F.first(value).alias("_v"))
    lo = picked.withColumnsRenamed({"_rank": "_lo", "_v": "_vlo"})
    hi = picked.withColumnsRenamed({"_rank": "_hi", "_v": "_vhi"})
    interpolated = (
        targets.join(lo, [*keys, "_lo"])
        .join(hi, [*keys, "_hi"])
        .select(*keys, "n", "_q", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("_qv"))
    )
    return interpolated.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("_q") == name, F.col("_qv"))).alias(name) for name in probs]
    )


def _enclosed_quantiles(df: DataFrame, cols: list[str], probs: Sequence[float]) -> dict[str, list[float]]:
    """Exact quantiles of columns that have values; ``df`` is read twice and only counts are shuffled.

    A column is absent if its approximate quantiles don't enclose all wanted places.
    """
    around = [min(1.0, max(0.0, p + side)) for p in probs for side in (-2 * ENCLOSING_ERROR, 2 * ENCLOSING_ERROR)]
    values = [F.col(c).cast("double") for c in cols]
    sizes = [F.count(v).alias(f"n{i}") for i, v in enumerate(values)]
    bounds = [F.percentile_approx(v, around, round(1 / ENCLOSING_ERROR)).alias(f"b{i}") for i, v in enumerate(values)]
    fitted = df.agg(*sizes, *bounds).first()
    places = {}
    for i, c in enumerate(cols):
        for j, p in enumerate(probs if fitted[f"n{i}"] else ()):
            at = float(p) * (fitted[f"n{i}"] - 1)
            places[c, j] = at, (c, j, math.floor(at), math.ceil(at), *fitted[f"b{i}"][2 * j : 2 * j + 2])
    if not places:
        return {}
    wanted = df.sparkSession.createDataFrame(
        [row for _, row in places.values()], "ratio string, place int, lower bigint, upper bigint, least double, most double"
    )
    near = unpivot_values(df, [], cols).join(F.broadcast(wanted), "ratio").where(F.col("value") <= F.col("most"))
    # All values below the enclosed ones are counted together, as NULL, which comes first.
    one = ["ratio", "place", "lower", "upper"]
    counted = near.groupBy(*one, F.when(F.col("value") >= F.col("least"), F.col("value")).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = counted.withColumn("end", F.sum("n").over(Window.partitionBy("ratio", "place").orderBy("value")))
    found = ranked.groupBy(*one).agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("below"),
        F.max("end").alias("end"),
        *[F.min(F.when(F.col("end") > F.col(side), F.col("value"))).alias(f"{side}_value") for side in ("lower", "upper")],
    )
    out: dict[str, dict[int, float]] = {}
    for r in found.collect():
        if r["below"] <= r["lower"] and r["upper"] < r["end"]:
            at = places[r["ratio"], r["place"]][0]
            out.setdefault(r["ratio"], {})[r["place"]] = r["lower_value"] + (at - r["lower"]) * (r["upper_value"] - r["lower_value"])
    return {c: [v[j] for j in range(len(probs))] for c, v in out.items() if len(v) == len(probs)}


def column_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    method: str = "exact",
    accuracy: int = 10000,
) -> dict[str, list[float | None]]:
    """Fit per-column quantiles over non-null values: {col: [value per prob]}.

    The result is bounded by len(cols) * len(probs) numbers, so it is brought to the driver
    as fitted parameters (as an ML estimator does) and applied later as literals.
    """
    cols = list(cols)
    names = {f"q{i}": float(p) for i, p in enumerate(probs)}
    out: dict[str, list[float | None]] = {c: [None] * len(probs) for c in cols}
    if method == "approx":
        row = df.agg(
            *[
                F.percentile_approx(F.col(c).cast("double"), [float(p) for p in probs], accuracy).alias(c)
                for c in cols
            ]
        ).first()
        for c in cols:
            if row[c] is not None:
                out[c] = [float(v) if v is not None else None for v in row[c]]
        return out
    if method != "exact":
        raise ValueError(f"unknown quantile method {method!r}")
    found = _enclosed_quantiles(df, cols, probs)
    out.update(found)
    rest = [c for c in cols if c not in found]
    if rest:
        for r in exact_quantiles(unpivot_values(df, [], rest), ["ratio"], names).collect():
            out[r["ratio"]] = [r[f"q{i}"] for i in range(len(probs))]
    return out


def grouped_quantiles(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], probs: dict[str, float]
) -> DataFrame:
    """Exact quantiles of several columns per group: ``keys + ratio + n + <prob names>``."""
    long = unpivot_values(df, keys, cols)
    return exact_quantiles(long, [*keys, "ratio"], probs)
