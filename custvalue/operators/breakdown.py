"""What segments buy, where and when: figures for dashboards and offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custvalue.functions.columns import cents, line_revenue_rounded
from custvalue.operators.lines import valid_lines, with_copies_together
from custvalue.operators.report import one_account_per_customer


def customer_value_dashboard(lines: DataFrame, scored: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers, purchases and revenue by month, registered country and segment, with all subtotals.

    A column that is totalled over is NULL; the row with three of them is the grand total.  Lines shrink to
    one row per customer and month before the eight levels are built, so these cost in proportion to
    customers, not to lines.
    """
    month = F.to_date(F.trunc("InvoiceDate", "month"))
    per_time = valid_lines(lines).groupBy(F.col("CustomerID").alias("_buyer"), "InvoiceDate").agg(
        F.sum(line_revenue_rounded()).alias("_revenue")
    )
    per_month = per_time.groupBy("_buyer", month.alias("month")).agg(
        F.count(F.lit(1)).alias("_purchases"), F.sum("_revenue").alias("_revenue")
    )
    acct = one_account_per_customer(accounts).select(
        F.col("CustomerID").alias("_acct_id"), F.col("Country").alias("_country")
    )
    known = scored.select("customer_id", F.col("kc_monetary_value").cast("int").alias("cluster_number")).join(
        acct, F.col("customer_id") == F.col("_acct_id"), "left"
    ).withColumn("country", F.coalesce("_country", F.lit("UNKNOWN")))
    joined = per_month.join(known, F.col("_buyer") == F.col("customer_id"))
    return joined.cube("month", "country", "cluster_number").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("_purchases").alias("purchases"),
        cents(F.sum("_revenue")).alias("revenue"),
    )


def segment_product_preferences(lines: DataFrame, scored: DataFrame) -> DataFrame:
    """Buyers of each product per segment, their share of the segment, and ``lift``: that share over the
    product's share of all customers.

    Lines shrink to one row per customer and product first.  ``description`` is the last in order among those
    of the product's valid lines, anonymous ones included; it is found apart, from the few distinct ones,
    because carrying texts along would make every task sort all its lines.
    """
    valid = valid_lines(lines).withColumnRenamed("StockCode", "stock_code")
    pairs = with_copies_together(
        valid.where("CustomerID is not null").select("CustomerID", "stock_code"), ["CustomerID", "stock_code"]
    ).distinct()
    # Without the shuffle in between, Spark leaves out the first step, as a maximum doesn't need it.
    described = valid.select(F.col("stock_code").alias("_named"), "Description").distinct().repartition("_named")
    names = described.groupBy("_named").agg(F.max("Description").alias("description"))
    members = scored.select("customer_id", F.col("kc_monetary_value").cast("int").alias("cluster_number"))
    bought = pairs.join(members, F.col("CustomerID") == F.col("customer_id")).groupBy(
        "cluster_number", "stock_code"
    ).agg(F.count(F.lit(1)).alias("buyers"))
    all_buyers = F.sum("buyers").over(Window.partitionBy("stock_code"))
    named = bought.withColumn("_all_buyers", all_buyers).join(
        names, F.col("stock_code").eqNullSafe(F.col("_named"))
    )
    sizes = members.groupBy(F.col("cluster_number").alias("_segment")).agg(F.count(F.lit(1)).alias("_size"))
    share = F.col("buyers") / F.col("_size")
    everyone = members.agg(F.count(F.lit(1))).scalar()
    return named.join(sizes, F.col("cluster_number").eqNullSafe(F.col("_segment"))).select(
        "cluster_number", "stock_code", "description", "buyers", share.alias("share_of_segment"),
        (share / (F.col("_all_buyers") / everyone)).alias("lift"),
    )
