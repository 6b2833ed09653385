"""Line-level operators: validity, revenue and data-quality audits of purchase lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custvalue.functions.columns import (
    REVENUE_SCALE,
    cents,
    is_valid_line,
    line_revenue_exact,
    line_revenue_rounded,
    validity_reason,
)


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines that count as purchases: dated, positive quantity, positive price.

    Anonymous lines (NULL customer) are kept and repeated rows stay repeated.  Written on
    source columns so Spark pushes the tests into the Parquet scan.
    """
    return lines.where(is_valid_line())


def line_revenue(lines: DataFrame) -> DataFrame:
    """Valid lines with ``revenue`` = quantity x price, exact to four places, as a double."""
    return valid_lines(lines).select(
        "CustomerID",
        "InvoiceDate",
        "Quantity",
        "UnitPrice",
        line_revenue_rounded().cast("double").alias("revenue"),
    )


def invalid_line_breakdown(lines: DataFrame) -> DataFrame:
    """Lines, distinct customers and revenue per first failed validity test (or 'valid').

    Every row of the input lands in exactly one reason, so the line counts add up to the
    table.  Revenue is the exact sum of quantity x price where both are present.
    """
    tagged = lines.select(
        validity_reason().alias("reason"),
        "CustomerID",
        line_revenue_exact().alias("_revenue"),
    )
    return tagged.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("CustomerID").alias("customers"),
        cents(F.coalesce(F.sum("_revenue"), F.lit(0))).alias("revenue"),
    )


DUPLICATE_KEY = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)


def with_copies_together(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The lines, shuffled so that those equal in ``keys`` share a task.

    Grouping them needs no further shuffle.  Most lines have no copy, so grouping before the shuffle
    as well would keep nearly all lines of a file split in memory and save nothing.
    """
    # Groups take 0.0 and -0.0 as equal, which the placement by hash wouldn't.
    exact = [c for c in keys if lines.schema[c].dataType.typeName() not in ("double", "float")]
    return lines.repartition(*exact)


def duplicate_line_audit(lines: DataFrame) -> DataFrame:
    """Per customer: groups of identical lines, their extra copies and the revenue they add.

    Lines are copies when equal in every field but ``ingested_at`` (NULL equals NULL).  A
    group of m copies contributes m - 1 extra rows; the extra revenue counts only copies that
    are valid purchase lines.  The first aggregation is keyed by the whole line, so a customer
    with very many lines is spread over many tasks.
    """
    groups = with_copies_together(lines, DUPLICATE_KEY).groupBy(*DUPLICATE_KEY).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    dup = groups.where(F.col("_copies") > 1).select(
        "CustomerID",
        (F.col("_copies") - 1).alias("_extra"),
        F.when(
            is_valid_line(),
            line_revenue_exact() * (F.col("_copies") - 1).cast("decimal(20,0)"),
        ).alias("_extra_revenue"),
    )
    return dup.groupBy(F.col("CustomerID").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.sum("_extra").alias("extra_rows"),
        cents(F.coalesce(F.sum("_extra_revenue"), F.lit(0))).alias("extra_revenue"),
    )


def anonymous_revenue_share(lines: DataFrame) -> DataFrame:
    """Share of valid revenue that comes from anonymous (no customer) lines; one row."""
    valid = valid_lines(lines).select(
        "CustomerID", line_revenue_rounded().alias("_revenue")
    )
    anonymous = F.col("CustomerID").isNull()
    totals = valid.agg(
        F.sum("_revenue").alias("_total"),
        F.sum(F.when(anonymous, F.col("_revenue"))).alias("_anon"),
        F.count(F.when(anonymous, F.lit(1))).alias("anonymous_lines"),
    )
    total = F.coalesce(F.col("_total"), F.lit(0).cast(f"decimal(38,{REVENUE_SCALE})"))
    anon = F.coalesce(F.col("_anon"), F.lit(0).cast(f"decimal(38,{REVENUE_SCALE})"))
    share = F.try_divide(anon.cast("decimal(28,4)") * F.lit(100), total.cast("decimal(28,4)"))
    return totals.select(
        cents(total).alias("total_revenue"),
        cents(anon).alias("anonymous_revenue"),
        cents(F.when(total != 0, share)).alias("anonymous_share_pct"),
        F.col("anonymous_lines").cast("bigint").alias("anonymous_lines"),
    )
