"""Valuation: the recency anchor, valued customers and their lifetime value.

The anchor (latest valid purchase, anonymous purchases included) is a one-value aggregate.
It is attached to every customer as an uncorrelated scalar subquery, so Spark computes it
once and never moves customer rows to join it.  By default it is read from the complete
profile after that profile has been written to the shared checkpoint folder, so the lines
are scanned only once per valuation.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custvalue.defaults import AS_OF, DISCOUNT, HORIZON_DAYS
from custvalue.functions.clv import clv, retention_clv as retention_clv_column
from custvalue.functions.clv import simple_clv as simple_clv_column
from custvalue.operators.lines import valid_lines
from custvalue.operators.profile import PROFILE_COLUMNS, customer_profile, recency_days
from custvalue.operators.report import one_account_per_customer
from custvalue.plans.workspace import materialize

VALUED_COLUMNS = PROFILE_COLUMNS + ("recency_dt", "CLV_SQL", "CLV_UDF")


def anchor_date(lines: DataFrame) -> DataFrame:
    """One row: ``dt_current_date``, the latest valid purchase time (NULL without one)."""
    return valid_lines(lines).agg(F.max("InvoiceDate").alias("dt_current_date"))


def anchor_of(profile: DataFrame) -> Column:
    """The anchor as a scalar Column, taken from a profile that still holds every group
    (the anonymous one included), before any customer is dropped."""
    return profile.agg(F.max("dt_last_Invoice")).scalar()


def data_freshness(lines: DataFrame, as_of: datetime.date | str | None = AS_OF) -> DataFrame:
    """Latest purchase date in the raw input (valid or not) beside the run date."""
    run_date = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return lines.agg(
        F.max(F.to_date("InvoiceDate")).alias("current_date_for_FRMV_CLV"),
    ).select("current_date_for_FRMV_CLV", run_date.alias("not_today"))


def with_recency_at_anchor(profile: DataFrame, anchor: Column | None = None) -> DataFrame:
    """Add ``recency_dt``: calendar days from the last purchase to the anchor, as FLOAT."""
    anchor = anchor_of(profile) if anchor is None else anchor
    return profile.withColumn(
        "recency_dt", recency_days("dt_last_Invoice", anchor).cast("float")
    )


def recency_at_anchor(lines: DataFrame) -> DataFrame:
    """Per profile group (anonymous included): last purchase, anchor and days between.

    The anchor comes from the written profile, so the lines are scanned once.
    """
    profile = materialize(customer_profile(lines))
    anchor = anchor_of(profile)
    return profile.select(
        "customer_id",
        "dt_last_Invoice",
        anchor.alias("dt_current_date"),
        recency_days("dt_last_Invoice", anchor).cast("float").alias("recency_dt"),
    )


def is_valued() -> Column:
    """Identified customers with purchases and positive spend after rounding."""
    return (
        F.col("customer_id").isNotNull()
        & (F.col("frequency") > 0)
        & (F.col("monetary_value") > 0)
    )


def valid_customers(lines: DataFrame, as_of=AS_OF) -> DataFrame:
    """Profiles of the customers that get a lifetime value."""
    return customer_profile(lines, as_of).where(is_valued())


def value_profiles(
    profile: DataFrame,
    discount: float = DISCOUNT,
    horizon: int = HORIZON_DAYS,
    anchor: Column | None = None,
) -> DataFrame:
    """Valued customers from a complete profile table (anonymous group included).

    The anchor is taken before dropping any group, then anonymous and zero-spend groups are
    removed and CLV is computed.  ``CLV_UDF`` is the same value as FLOAT, the type the SQL
    function returns.
    """
    with_r = with_recency_at_anchor(profile, anchor)
    valued = with_r.where(is_valued())
    value = clv("monetary_value", "frequency", "recency_dt", discount, horizon)
    return valued.select(
        *PROFILE_COLUMNS,
        "recency_dt",
        value.alias("CLV_SQL"),
        value.cast("float").alias("CLV_UDF"),
    )


def anchor_from_lines(lines: DataFrame) -> Column:
    """The anchor as a scalar Column computed straight from the lines.

    Equal to the maximum over the profile, but planned as a partial max per task with no
    shuffle, while the profile itself can skip anonymous lines entirely.
    """
    return anchor_date(lines).scalar()


def value_customers(
    lines: DataFrame,
    as_of=AS_OF,
    discount: float = DISCOUNT,
    horizon: int = HORIZON_DAYS,
    materialize_profile: bool = True,
) -> DataFrame:
    """Valued customers with recency to the anchor and CLV, in no particular order.

    By default the complete profile (anonymous group included, about one row per customer)
    is written to the shared checkpoint folder first: the lines are then scanned once, the
    anchor is read from the small profile table, and a lost executor re-reads the profile
    instead of recomputing it from the lines.  With ``materialize_profile=False`` the result
    stays one lazy plan, and the anchor is a second, shuffle-free pass over the lines.
    """
    if materialize_profile:
        profile = materialize(customer_profile(lines, as_of))
        return value_profiles(profile, discount, horizon)
    return value_profiles(customer_profile(lines, as_of), discount, horizon, anchor_from_lines(lines))


def order_customers(valued: DataFrame) -> DataFrame:
    """Highest spend first; ties by customer id so the order is total."""
    return valued.orderBy(F.desc("monetary_value"), F.asc("customer_id"))


def customer_clv(
    lines: DataFrame, as_of=AS_OF, discount: float = DISCOUNT, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Valued customers ordered by spend (the sort is only for presentation)."""
    return order_customers(value_customers(lines, as_of, discount, horizon))


def top_rows(df: DataFrame, n: int = 3, *order: str | Column) -> DataFrame:
    """The first ``n`` rows by ``order`` (any ``n`` rows without one), for previews.

    With an order Spark plans a top-k: each task keeps its best ``n`` rows and only those
    reach the final merge, so no table is sorted or collected whole.
    """
    return (df.orderBy(*order) if order else df).limit(n)


def top_spending_customers(valued: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest spenders, ties by lower id, with their rank.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its best ``n`` rows.
    """
    top = top_rows(valued, n, F.desc("monetary_value"), F.asc("customer_id"))
    # At most ``n`` rows reach this window, so ranking them in one task is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("monetary_value"), F.asc("customer_id")))
    return top.select(
        rank.cast("int").alias("spend_rank"),
        "customer_id",
        "monetary_value",
        "frequency",
        "CLV_SQL",
    )


def clv_discount_sweep(
    valued: DataFrame,
    discounts: Sequence[float] = (0.0, 0.05, 0.1, 0.15, 0.2),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """CLV of every valued customer under each discount rate (one row per pair).

    The rates are a short literal array exploded per customer; no join or shuffle.
    """
    rates = F.explode(F.array(*[F.lit(float(d)) for d in discounts])).alias("discount")
    exploded = valued.select("customer_id", "monetary_value", "frequency", "recency_dt", rates)
    return exploded.select(
        "customer_id",
        "discount",
        clv("monetary_value", "frequency", "recency_dt", F.col("discount"), horizon).alias("clv"),
    )


def simple_clv(valued: DataFrame, years: float = 3.0, anchor: Column | None = None) -> DataFrame:
    """Purchase value x purchases per year x years, per valued customer.

    Purchases per year scale the frequency by the customer's observed days (first purchase
    to the anchor, inclusive).  ``anchor`` defaults to the latest last purchase of ``valued``;
    pass the full-profile anchor when anonymous lines may be later.
    """
    anchor = valued.agg(F.max("dt_last_Invoice")).scalar() if anchor is None else anchor
    days = recency_days("dt_first_Invoice", anchor) + F.lit(1)
    value = F.try_divide(F.col("monetary_value"), F.col("frequency"))
    per_year = F.try_divide(F.col("frequency") * F.lit(365.0), days.cast("double"))
    return valued.select(
        "customer_id",
        value.alias("purchase_value"),
        per_year.alias("purchases_per_year"),
        simple_clv_column(value, per_year, years).alias("simple_clv"),
    )


def retention_clv(valued: DataFrame, accounts: DataFrame, markets: DataFrame) -> DataFrame:
    """Retention-based CLV per valued customer from its account and its country's market.

    The account supplies the country and acquisition cost (the market's default cost when the
    account has none); the market supplies discount, retention and expected lifetime.  Every
    valued customer appears once: accounts and markets are reduced to one row per key before
    the left joins.  The market table is one row per country; Spark broadcasts it when small.
    """
    acct = one_account_per_customer(accounts).select(
        F.col("CustomerID").alias("_acct_id"),
        F.col("Country").alias("_country"),
        F.col("acquisition_cost").alias("_acct_cost"),
    )
    market = F.struct("discount_rate", "retention_rate", "expected_lifetime_years", "acquisition_cost")
    mkt = markets.groupBy("country").agg(F.min(market).alias("_m")).select(
        F.col("country").alias("_mkt_country"),
        F.col("_m.discount_rate").alias("_discount"),
        F.col("_m.retention_rate").alias("_retention"),
        F.col("_m.expected_lifetime_years").alias("_lifetime"),
        F.col("_m.acquisition_cost").alias("_mkt_cost"),
    )
    joined = valued.select("customer_id", "monetary_value", "frequency").join(
        acct, F.col("customer_id") == F.col("_acct_id"), "left"
    ).join(mkt, F.col("_country") == F.col("_mkt_country"), "left")
    revenue = F.try_divide(F.col("monetary_value"), F.col("frequency"))
    cost = F.coalesce(F.col("_acct_cost"), F.col("_mkt_cost"))
    value = retention_clv_column(revenue, F.col("_lifetime"), cost, F.col("_discount"), F.col("_retention"))
    has_all = F.col("_acct_id").isNotNull() & F.col("_mkt_country").isNotNull()
    return joined.select(
        "customer_id",
        revenue.alias("revenue_per_purchase"),
        F.when(has_all, value).alias("retention_clv"),
    )
