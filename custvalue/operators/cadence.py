"""Purchase cadence: time between a customer's consecutive purchase times.

Consecutive gaps need each customer's purchase times in order, but one customer may hold a
large share of all lines.  Distinct purchase times are therefore ordered within
(customer, day) groups, which hold at most one day of purchase times, and the first time of
each day is linked to the last time of the customer's previous active day through a second
window over (customer, day) summaries, whose length is bounded by the number of days covered.
No group grows with the customer's total history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custvalue.operators.lines import valid_lines
from custvalue.operators.ranking import quantiles, ranked_groups


def medians(values: DataFrame, key: str, column: str) -> DataFrame:
    """``key`` and the exact median of ``column`` per key, named like the column.

    Equal values are counted first; a running count in value order then shows which one or two
    hold the middle.
    """
    counted = values.groupBy(key, column).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(key).orderBy(column)
    total = F.sum("_n").over(Window.partitionBy(key))
    placed = counted.withColumns({"_upto": F.sum("_n").over(ordered), "_total": total})
    lower, upper = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    holds = lambda place: (F.col("_upto") >= place) & (F.col("_upto") - F.col("_n") < place)
    return placed.where(holds(lower) | holds(upper)).groupBy(key).agg(F.avg(column).alias(column))


def purchase_gaps(lines: DataFrame) -> DataFrame:
    """One row per identified customer's purchase time after the first, with the days
    since the customer's previous purchase time."""
    times = (
        valid_lines(lines)
        .where(F.col("CustomerID").isNotNull())
        .select(F.col("CustomerID").alias("customer_id"), "InvoiceDate")
        .distinct()
        .withColumn("day", F.to_date("InvoiceDate"))
    )
    within_day = Window.partitionBy("customer_id", "day").orderBy("InvoiceDate")
    ordered = times.withColumn("_prev", F.lag("InvoiceDate").over(within_day))
    days = times.groupBy("customer_id", "day").agg(F.max("InvoiceDate").alias("_last"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = days.select("customer_id", "day", F.lag("_last").over(by_day).alias("_prev_day_last"))
    linked = ordered.join(days, ["customer_id", "day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    return linked.where(prev.isNotNull()).select(
        "customer_id",
        "InvoiceDate",
        (F.timestamp_diff("MICROSECOND", prev, F.col("InvoiceDate")) / F.lit(86_400e6)).alias("gap_days"),
    )


def repeat_purchase_interval(lines: DataFrame) -> DataFrame:
    """Per customer with two or more purchase times: the number of purchase times, the mean
    and the median gap in days."""
    gaps = purchase_gaps(lines)
    means = gaps.groupBy("customer_id").agg(
        (F.count(F.lit(1)) + 1).alias("purchase_times"), F.avg("gap_days").alias("mean_gap_days")
    )
    middle = medians(gaps, "customer_id", "gap_days").withColumnRenamed("gap_days", "median_gap_days")
    return means.join(middle, "customer_id")


def repeat_interval_by_segment(intervals: DataFrame, scored: DataFrame) -> DataFrame:
    """Per rule segment: customers with two or more purchase times, and the median and mean
    of their median gaps in days."""
    segment = F.col("kc_monetary_value").cast("int").alias("cluster_number")
    joined = intervals.join(scored.select("customer_id", segment), "customer_id")
    means = joined.groupBy("cluster_number").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("median_gap_days").alias("mean_of_median_gap_days"),
    )
    # A segment may hold a third of all customers, so its median comes from distributed ranks.
    pairs = joined.select(F.col("cluster_number").alias("m"), F.col("median_gap_days").alias("v"))
    middle = quantiles(ranked_groups(pairs), [0.5]).select(
        F.col("m").alias("_segment"), F.col("q")[0].alias("median_gap_days")
    )
    return means.join(middle, F.col("cluster_number").eqNullSafe(F.col("_segment"))).select(
        "cluster_number", "customers", "median_gap_days", "mean_of_median_gap_days"
    )
