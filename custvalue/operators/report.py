"""Segment statistics and the segment report.

Scored rows are keyed by customer (one row each), so customers per segment are a plain row
count: each task pre-aggregates its rows and only one partial row per segment and task is
shuffled.  Means of money columns are exact decimal means, rounded half up at the end.
The report has one row per reached segment, at most the number of rules in the model, so
its whole-report share is computed over that bounded set of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custvalue.functions.columns import cents, cents_decimal, exact_mean
from custvalue.operators.ranking import quantiles, ranked_groups


def _segment_aggregates(scored: DataFrame, *keys: str | Column) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count("customer_id").alias("customer_count"),
        exact_mean("CLV_SQL").alias("_clv_mean"),
        exact_mean("monetary_value").alias("_monetary_mean"),
    )


def share_pct(part: Column, whole: Column) -> Column:
    """``round(part / whole * 100, 2)`` computed exactly, half up; NULL for a zero whole."""
    # decimal(22,0) / decimal(20,0) keeps 16 decimals, so half-up ties stay exact for
    # totals up to about 10^13 customers.
    num = (part.cast("decimal(20,0)") * F.lit(100)).cast("decimal(22,0)")
    return cents(F.try_divide(num, whole.cast("decimal(20,0)")))


def segment_stats(scored: DataFrame) -> DataFrame:
    """Per segment: customers and unrounded mean CLV and mean spend."""
    agg = _segment_aggregates(scored, F.col("kc_monetary_value").alias("cluster_number"))
    return agg.select(
        F.col("cluster_number").cast("int").alias("cluster_number"),
        F.col("customer_count").cast("bigint").alias("customer_count"),
        F.col("_clv_mean").cast("double").alias("avg_clv"),
        F.col("_monetary_mean").cast("double").alias("avg_monetary_value"),
    )


def segment_counts(scored: DataFrame) -> DataFrame:
    """Per segment: scored rows and distinct customers (equal when rows are keyed by
    customer; this operator checks exactly that)."""
    return scored.groupBy(F.col("kc_monetary_value").cast("int").alias("cluster_number")).agg(
        F.count(F.lit(1)).alias("qty_records"),
        F.count_distinct("customer_id").alias("customer_count"),
    )


def order_segments(report: DataFrame) -> DataFrame:
    """Most valuable segment first; ties by segment number."""
    return report.orderBy(F.desc("avg_clv"), F.asc("cluster_number"))


def segment_report(scored: DataFrame) -> DataFrame:
    """Share of customers, mean CLV and mean spend per reached segment, by value."""
    agg = _segment_aggregates(scored, F.col("kc_monetary_value").alias("cluster_number"))
    total = F.sum("customer_count").over(Window.partitionBy())
    report = agg.select(
        F.col("cluster_number").cast("int").alias("cluster_number"),
        share_pct(F.col("customer_count"), total).alias("percent_of_customers"),
        cents(F.col("_clv_mean")).alias("avg_clv"),
        cents(F.col("_monetary_mean")).alias("avg_monetary_value"),
    )
    return order_segments(report)


def one_account_per_customer(accounts: DataFrame) -> DataFrame:
    """Accounts reduced to one row per CustomerID (the smallest row, deterministically), so
    a repeated key can never duplicate customers in a join."""
    cols = [c for c in accounts.columns if c != "CustomerID"]
    row = F.struct(*cols)
    return (
        accounts.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.min(row).alias("_a"))
        .select("CustomerID", *[F.col(f"_a.{c}").alias(c) for c in cols])
    )


def segment_report_by_country(scored: DataFrame, accounts: DataFrame) -> DataFrame:
    """The segment report per registered country ('UNKNOWN' without account or country)."""
    acct = one_account_per_customer(accounts).select(
        F.col("CustomerID").alias("_acct_id"), F.col("Country").alias("_country")
    )
    joined = scored.join(acct, F.col("customer_id") == F.col("_acct_id"), "left").withColumn(
        "country", F.coalesce(F.col("_country"), F.lit("UNKNOWN"))
    )
    agg = _segment_aggregates(
        joined, "country", F.col("kc_monetary_value").alias("cluster_number")
    )
    country_total = F.sum("customer_count").over(Window.partitionBy("country"))
    return agg.select(
        "country",
        F.col("cluster_number").cast("int").alias("cluster_number"),
        F.col("customer_count").cast("bigint").alias("customers"),
        share_pct(F.col("customer_count"), country_total).alias("percent_of_country"),
        cents(F.col("_clv_mean")).alias("avg_clv"),
        cents(F.col("_monetary_mean")).alias("avg_monetary_value"),
    )


def clv_percentile_bands(scored: DataFrame, steps: int = 10) -> DataFrame:
    """Exact lifetime-value quantiles per segment (deciles by default), linearly
    interpolated between neighbouring customers like ``percentile_cont``.

    Ranks come from the distributed exact-rank operator, grouped by segment, so no segment's
    customers are sorted in one task.
    """
    pairs = scored.select(F.col("kc_monetary_value").alias("m"), F.col("CLV_SQL").alias("v"))
    bands = quantiles(ranked_groups(pairs), [k / steps for k in range(1, steps)])
    return bands.select(F.col("m").cast("int").alias("cluster_number"), F.posexplode("q")).select(
        "cluster_number", (F.col("pos") + 1).alias("band"), F.col("col").alias("clv")
    )


def clv_value_concentration(scored: DataFrame, fractions=(0.01, 0.1, 0.2)) -> DataFrame:
    """Share of total lifetime value held by the top customers, overall (NULL segment) and
    per segment: for each fraction p, the ``ceil(p * n)`` highest-CLV customers' share of the
    group's total, in percent (NULL when the total is not positive).

    Exact ranks tell how many customers of each distinct value are among the top ones.
    """
    all_key = "all"
    value = F.col("CLV_SQL").alias("v")
    ranked = ranked_groups(scored.select(F.inline(F.array(
        F.struct(F.lit(all_key).alias("m"), value),
        F.struct(F.col("kc_monetary_value").cast("string").alias("m"), value),
    ))))
    tops = ranked.withColumn("top_fraction", F.explode(F.array(*[F.lit(float(p)) for p in fractions])))
    customers = F.greatest(F.lit(1), F.ceil(F.col("top_fraction") * F.col("n")))
    among = F.greatest(F.lit(0), F.col("below") + F.col("cnt") - F.col("n") + F.col("customers"))
    worth = lambda number: F.sum(cents_decimal("v") * number.cast("decimal(20,0)"))
    sums = tops.withColumn("customers", customers).groupBy("m", "top_fraction", "customers").agg(
        worth(F.col("cnt")).alias("_total"), worth(F.least(F.col("cnt"), among)).alias("_top")
    )
    share = F.try_divide(F.col("_top") * F.lit(100), F.col("_total"))
    return sums.select(
        F.when(F.col("m") != all_key, F.col("m").cast("int")).alias("cluster_number"),
        "top_fraction",
        "customers",
        F.when(F.col("_total") > 0, cents(share)).alias("value_share_pct"),
    )
