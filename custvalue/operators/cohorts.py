"""Customers by first-purchase month: how many buy again later, and what they are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custvalue.functions.columns import cents, exact_mean, exact_sum
from custvalue.operators.lines import valid_lines
from custvalue.operators.report import share_pct


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Per first-purchase month (cohort) and months since it: active identified customers,
    the cohort's size and the active share.

    Lines are first reduced to distinct (customer, month) pairs, a few per customer, so a
    customer with a very large share of the lines is no hot key in the later steps.
    """
    active = (
        valid_lines(lines)
        .where(F.col("CustomerID").isNotNull())
        .select("CustomerID", F.trunc(F.to_date("InvoiceDate"), "month").alias("month"))
        .distinct()
    )
    first = active.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    tagged = active.join(first, "CustomerID").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    )
    counts = tagged.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        size.alias("cohort_size"),
        share_pct(F.col("active_customers"), size).alias("retention_pct"),
    )


def clv_by_cohort(valued: DataFrame) -> DataFrame:
    """Per first-purchase month of valued customers: how many there are, and their total and mean
    lifetime value."""
    month = F.trunc(F.to_date("dt_first_Invoice"), "month").alias("cohort_month")
    return valued.groupBy(month).agg(
        F.count(F.lit(1)).alias("customers"),
        exact_sum("CLV_SQL").cast("double").alias("total_clv"),
        cents(exact_mean("CLV_SQL")).alias("avg_clv"),
    )
