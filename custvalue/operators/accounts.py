"""Operators that relate purchase lines and valued customers to customer accounts.

Lines are aggregated per customer before any join, so a customer with a huge share of the
lines reaches the join as a single row.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custvalue.defaults import DISCOUNT
from custvalue.functions.clv import clv
from custvalue.functions.columns import cents, exact_mean, exact_sum, line_revenue_rounded
from custvalue.operators.lines import valid_lines
from custvalue.operators.report import one_account_per_customer


def lines_without_account(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Identified buyers with no account row: their valid lines and exact spend."""
    per_customer = (
        valid_lines(lines)
        .where(F.col("CustomerID").isNotNull())
        .groupBy(F.col("CustomerID").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(line_revenue_rounded()).alias("_revenue"),
        )
    )
    known = accounts.select(F.col("CustomerID").alias("_acct_id")).where(
        F.col("_acct_id").isNotNull()
    )
    return per_customer.join(
        known, F.col("customer_id") == F.col("_acct_id"), "left_anti"
    ).select("customer_id", "lines", cents(F.col("_revenue")).alias("revenue"))


def customers_without_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts that never made a valid purchase (prospects, for example)."""
    buyers = (
        valid_lines(lines)
        .where(F.col("CustomerID").isNotNull())
        .select(F.col("CustomerID").alias("_buyer"))
        .distinct()
    )
    acct = one_account_per_customer(accounts)
    return acct.join(buyers, F.col("CustomerID") == F.col("_buyer"), "left_anti").select(
        F.col("CustomerID").alias("customer_id"),
        "signup_channel",
        "acquired_at",
        "acquisition_cost",
        "account_status",
    )


# Acquisition costs are money amounts; means are exact for up to this many decimals.
COST_SCALE = 6


def clv_by_acquisition_channel(valued: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers, total and mean CLV and mean acquisition cost per signup channel.

    Channels are compared trimmed and lower-cased; customers without an account or channel
    fall under 'unknown'.
    """
    acct = one_account_per_customer(accounts).select(
        F.col("CustomerID").alias("_acct_id"),
        F.lower(F.regexp_replace("signup_channel", r"^\s+|\s+$", "")).alias("_channel"),
        F.col("acquisition_cost").alias("_cost"),
    )
    joined = valued.join(acct, F.col("customer_id") == F.col("_acct_id"), "left")
    return joined.groupBy(F.coalesce(F.col("_channel"), F.lit("unknown")).alias("channel")).agg(
        F.count(F.lit(1)).alias("customers"),
        cents(exact_sum("CLV_SQL")).alias("total_clv"),
        cents(exact_mean("CLV_SQL")).alias("avg_clv"),
        cents(exact_mean("_cost", COST_SCALE)).alias("avg_acquisition_cost"),
    )


def clv_by_market(valued: DataFrame, accounts: DataFrame, markets: DataFrame,
                  horizon: int = 365) -> DataFrame:
    """Per market (the account's registered country): customers, mean CLV at the default
    discount and mean CLV at the market's own yearly discount rate.

    Customers without an account, country or market row fall under 'UNKNOWN' with no market
    rate.  The market table has one row per country and is small; Spark broadcasts it.
    """
    acct = one_account_per_customer(accounts).select(
        F.col("CustomerID").alias("_acct_id"), F.col("Country").alias("_country"))
    mkt = markets.groupBy("country").agg(
        F.min(F.struct("currency", "discount_rate")).alias("_m")
    ).select(F.col("country").alias("_mkt"), F.col("_m.currency").alias("currency"),
             F.col("_m.discount_rate").alias("discount_rate"))
    joined = valued.join(acct, F.col("customer_id") == F.col("_acct_id"), "left").join(
        mkt, F.col("_country") == F.col("_mkt"), "left")
    market_clv = clv("monetary_value", "frequency", "recency_dt", F.col("discount_rate"), horizon)
    with_clv = joined.select(
        F.when(F.col("_mkt").isNotNull(), F.col("_mkt")).otherwise(F.lit("UNKNOWN")).alias("country"),
        "currency", "discount_rate", "CLV_SQL", market_clv.alias("_market_clv"),
    )
    return with_clv.groupBy("country", "currency", "discount_rate").agg(
        F.count(F.lit(1)).alias("customers"),
        cents(exact_mean("CLV_SQL")).alias("avg_clv_default"),
        cents(exact_mean("_market_clv")).alias("avg_clv_market"),
    )


def estimate_clv_inputs(
    valued: DataFrame, accounts: DataFrame, cut: datetime.datetime, discount: float = DISCOUNT
) -> DataFrame:
    """The inputs of the retention-based lifetime value per country, from what customers did.

    ``revenue_per_purchase`` weighs every purchase alike, ``lifetime_years`` runs from first to last
    purchase, and ``retention_rate`` is the share of customers first seen before ``cut`` who bought
    at or after it.  Countries are those of the accounts, 'UNKNOWN' without one.  An estimate that no
    customer contributes to is NULL, and ``market_clv``, the value these inputs give, is then NULL too.
    """
    acct = one_account_per_customer(accounts).select(
        F.col("CustomerID").alias("_acct_id"), F.col("Country").alias("_country"),
        F.col("acquisition_cost").alias("_cost"),
    )
    joined = valued.join(acct, F.col("customer_id") == F.col("_acct_id"), "left")
    early = F.col("dt_first_Invoice") < F.lit(cut)
    days = F.datediff(F.to_date("dt_last_Invoice"), F.to_date("dt_first_Invoice"))
    mean = lambda total, number: F.try_divide(total.cast("double"), number)
    inputs = joined.groupBy(F.coalesce("_country", F.lit("UNKNOWN")).alias("country")).agg(
        F.count(F.lit(1)).alias("customers"),
        mean(exact_sum("monetary_value"), F.sum("frequency")).alias("revenue_per_purchase"),
        mean(F.sum(days) / F.lit(365.0), F.count(F.lit(1))).alias("lifetime_years"),
        mean(exact_sum("_cost", COST_SCALE), F.count("_cost")).alias("acquisition_cost"),
        mean(F.count_if(early & (F.col("dt_last_Invoice") >= F.lit(cut))), F.count_if(early))
        .alias("retention_rate"),
    )
    value = F.col("revenue_per_purchase") * F.col("lifetime_years") - F.col("acquisition_cost")
    factor = F.lit(1.0 + discount) - F.col("retention_rate")
    return inputs.withColumn("market_clv", F.try_divide(value, factor))
