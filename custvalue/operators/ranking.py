"""Exact ranks and quantiles that never put a whole column into one task.

Rows are counted per group and distinct value first (a value held by a third of all rows shrinks
to one partial row per task).  The distinct values are then range-partitioned and written with
the number of their partition; the totals of the partitions, a small table, give each partition
its offset, and a window inside the partition adds the rest.  Quantiles and cut points are plain
aggregates over the result, one row per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custvalue.plans.workspace import materialize


def ranked_values(df: DataFrame, measures: Mapping[str, Column | str]) -> DataFrame:
    """``ranked_groups`` of several columns, each a group ``m`` under its name in ``measures``."""
    pairs = F.array(*[
        F.struct(F.lit(name).alias("m"),
                 (F.col(c) if isinstance(c, str) else c).cast("double").alias("v"))
        for name, c in measures.items()
    ])
    return ranked_groups(df.select(F.inline(pairs)))


def ranked_groups(pairs: DataFrame) -> DataFrame:
    """``m``, ``v``, ``cnt``, ``below`` and ``n`` for every distinct value ``v`` of each group ``m``:
    the rows holding it, the rows of the group with a smaller value, and all its rows.

    NULL values are left out; NaN is larger than any other value.  Groups may be of any number.
    """
    counts = (
        pairs.select("m", F.col("v").cast("double").alias("v")).where(F.col("v").isNotNull())
        .groupBy("m", "v").agg(F.count(F.lit(1)).alias("cnt"))
    )
    placed = materialize(
        counts.repartitionByRange("m", "v").withColumn("part", F.spark_partition_id()), "ranks"
    )
    group = Window.partitionBy("_m")
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(F.col("m").alias("_m"), F.col("part").alias("_part")).agg(
        F.sum("cnt").alias("_rows")
    )
    offsets = totals.select(
        "_m", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(group).alias("n"),
    )
    within = Window.partitionBy("m", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    here = F.col("m").eqNullSafe(F.col("_m")) & (F.col("part") == F.col("_part"))
    return (
        placed.withColumn("_before", F.coalesce(F.sum("cnt").over(within), F.lit(0)))
        .join(offsets, here)
        .select("m", "v", "cnt", (F.col("_offset") + F.col("_before")).alias("below"), "n")
    )


def cut_points(ranked: DataFrame, tiers: int = 5) -> dict[str, list[float | None]]:
    """Per measure, for k = 1 .. tiers - 1, the smallest value with ``tiers * below >= k * n``.

    A value's tier ``1 + floor(tiers * below / n)`` is then one plus the number of cut points
    it reaches.  Integer arithmetic keeps the boundaries exact.
    """
    reached = lambda k: F.col("below") * tiers >= F.col("n") * k
    cuts = F.array(*[F.min(F.when(reached(k), F.col("v"))) for k in range(1, tiers)])
    return {r["m"]: r["cuts"] for r in ranked.groupBy("m").agg(cuts.alias("cuts")).collect()}


def quantiles(ranked: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """``m`` and the array ``q`` of each group's quantiles, interpolated linearly between the values
    at the positions around ``fraction * (n - 1)``."""

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("below") + F.col("cnt") > place, F.col("v")))

    def quantile(fraction: float) -> Column:
        place = F.lit(float(fraction)) * (F.col("n") - 1)
        low, high = at(F.floor(place)), at(F.ceil(place))
        return F.when(low == high, low).otherwise(low + F.max(place - F.floor(place)) * (high - low))

    return ranked.groupBy("m").agg(F.array(*map(quantile, fractions)).alias("q"))


def tier_of(value: Column, cuts: Sequence[float | None]) -> Column:
    """1 + the number of cut points the value reaches (NULL for a NULL value)."""
    out = F.lit(1)
    for c in cuts:
        if c is not None:
            out = out + F.when(value >= F.lit(float(c)), 1).otherwise(0)
    return F.when(value.isNotNull(), out).cast("int")
