"""Checking a valuation against what its customers did next."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custvalue.functions.columns import REVENUE_SCALE, cents, exact_mean, exact_ratio, line_revenue_rounded
from custvalue.operators.lines import valid_lines
from custvalue.operators.segments import SegmentModel, assign_segments
from custvalue.operators.value import value_customers


def clv_backtest(lines: DataFrame, model: SegmentModel, cut: datetime.datetime) -> DataFrame:
    """Per segment of the customers as they stood at ``cut``: predicted value and later spend.

    Customers are valued and segmented from purchases before ``cut`` alone, with an anchor of their
    own.  Means are over all customers of a segment, those who never returned included.  Later spend of
    anonymous and new customers belongs to no segment.  ``percent_of_later_spend`` is NULL when
    nobody came back.
    """
    scored = assign_segments(value_customers(lines.where(F.col("InvoiceDate") < F.lit(cut))), model)
    later = (
        valid_lines(lines)
        .where((F.col("InvoiceDate") >= F.lit(cut)) & F.col("CustomerID").isNotNull())
        .groupBy(F.col("CustomerID").alias("_id"))
        .agg(F.sum(line_revenue_rounded()).alias("_spend"))
    )
    joined = scored.join(later, F.col("customer_id") == F.col("_id"), "left")
    segments = joined.groupBy(F.col("kc_monetary_value").cast("int").alias("cluster_number")).agg(
        F.count(F.lit(1)).alias("customers"),
        exact_mean("CLV_SQL").alias("_clv"),
        F.count("_id").alias("returning_customers"),
        F.coalesce(F.sum("_spend"), F.lit(0)).alias("_spend"),
    )
    # One row per segment of the model reaches this window.
    total = F.sum("_spend").over(Window.partitionBy())
    exact = lambda c: c.cast(f"decimal(28,{REVENUE_SCALE})")
    return segments.select(
        "cluster_number",
        "customers",
        cents(F.col("_clv")).alias("avg_clv"),
        "returning_customers",
        cents(exact_ratio(F.col("_spend"), F.col("customers"))).alias("avg_later_spend"),
        cents(F.try_divide(exact(F.col("_spend")) * 100, exact(total))).alias("percent_of_later_spend"),
    )
