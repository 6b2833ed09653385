"""Recency / frequency / monetary profiles per customer.

All metrics of a profile come from one ``groupBy(customer)``.  Spark plans the distinct
purchase-time count as a two-level aggregation: first by (customer, purchase time), then by
customer.  The first shuffle is keyed by both columns, so a customer with a very large share
of the lines is still spread over many tasks, and the second shuffle carries one partial row
per customer and task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.defaults import AS_OF
from custvalue.functions.columns import cents, exact_ratio, line_revenue_rounded
from custvalue.operators.lines import valid_lines

PROFILE_COLUMNS = (
    "customer_id",
    "frequency",
    "recency_now",
    "monetary_value",
    "avg_revenue",
    "dt_first_Invoice",
    "dt_last_Invoice",
)


def _as_of(as_of: datetime.date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("date")


def recency_days(last: str | Column, as_of: datetime.date | str | Column | None = AS_OF) -> Column:
    """Calendar days (midnights crossed) from a purchase time to a run date.

    ``as_of=None`` uses the session's current date, as a live report would.
    """
    last_col = F.col(last) if isinstance(last, str) else last
    return F.datediff(_as_of(as_of), F.to_date(last_col))


def _by_customer(lines: DataFrame):
    return valid_lines(lines).groupBy(F.col("CustomerID").alias("customer_id"))


def profile_aggregates(lines: DataFrame) -> DataFrame:
    """Per customer (NULL as one group): distinct purchase times, exact revenue sum, line
    count and first / last purchase.  The mergeable state behind every profile."""
    return _by_customer(lines).agg(
        F.count_distinct("InvoiceDate").alias("frequency"),
        F.sum(line_revenue_rounded()).alias("revenue_sum"),
        F.count(F.lit(1)).alias("line_count"),
        F.min("InvoiceDate").alias("dt_first_Invoice"),
        F.max("InvoiceDate").alias("dt_last_Invoice"),
    )


def finish_profile(aggregates: DataFrame, as_of=AS_OF, keys: tuple[str, ...] = ()) -> DataFrame:
    """Turn profile aggregates into the published profile columns (after any ``keys``)."""
    return aggregates.select(
        *keys,
        "customer_id",
        F.col("frequency").cast("bigint").alias("frequency"),
        recency_days("dt_last_Invoice", as_of).alias("recency_now"),
        cents(F.col("revenue_sum")).alias("monetary_value"),
        cents(exact_ratio(F.col("revenue_sum"), F.col("line_count"))).alias("avg_revenue"),
        "dt_first_Invoice",
        "dt_last_Invoice",
    )


def customer_profile(lines: DataFrame, as_of=AS_OF) -> DataFrame:
    """Recency, frequency and monetary profile per customer over valid lines.

    frequency counts distinct purchase times; monetary_value and avg_revenue (per line) come
    from the exact revenue sum, rounded half up to cents; recency_now counts days from the
    last purchase to ``as_of``.  Anonymous lines form one group with a NULL id.
    """
    return finish_profile(profile_aggregates(lines), as_of)


def purchase_frequency(lines: DataFrame) -> DataFrame:
    """Distinct purchase times per customer."""
    return _by_customer(lines).agg(F.count_distinct("InvoiceDate").alias("frequency"))


def customer_monetary_value(lines: DataFrame) -> DataFrame:
    """Exact total spend per customer, rounded half up to cents."""
    return _by_customer(lines).agg(
        cents(F.sum(line_revenue_rounded())).alias("monetary_value")
    )


def customer_avg_revenue(lines: DataFrame) -> DataFrame:
    """Mean revenue per valid line per customer, from the exact sum, rounded to cents."""
    return _by_customer(lines).agg(
        cents(exact_ratio(F.sum(line_revenue_rounded()), F.count(F.lit(1)))).alias("avg_revenue")
    )


def customer_purchase_span(lines: DataFrame) -> DataFrame:
    """First and last valid purchase time per customer."""
    return _by_customer(lines).agg(
        F.min("InvoiceDate").alias("dt_first_Invoice"),
        F.max("InvoiceDate").alias("dt_last_Invoice"),
    )


def customer_item_stats(lines: DataFrame) -> DataFrame:
    """Mean and total units per customer over valid lines (mean rounded half up)."""
    agg = _by_customer(lines).agg(
        F.sum("Quantity").alias("total_items"), F.count(F.lit(1)).alias("_lines")
    )
    return agg.select(
        "customer_id",
        cents(exact_ratio(F.col("total_items").cast("decimal(28,0)"), F.col("_lines"), scale=0))
        .alias("avg_items"),
        F.col("total_items").cast("bigint").alias("total_items"),
    )


def recency_now(lines: DataFrame, as_of=AS_OF) -> DataFrame:
    """Days from each customer's last valid purchase to ``as_of``."""
    return customer_purchase_span(lines).select(
        "customer_id", recency_days("dt_last_Invoice", as_of).alias("recency_now")
    )
