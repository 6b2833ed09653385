"""Validity, revenue and exact rounding.

Money is summed as decimals, not doubles: a double sum depends on the order in which Spark
happens to merge partial aggregates, so two runs (or two engines) could disagree by a cent.
Decimal sums are exact and order independent, and ``round`` on a decimal is half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Scale of line revenue: prices with up to four decimals times whole quantities are exact.
REVENUE_SCALE = 4
REVENUE_TYPE = DecimalType(38, REVENUE_SCALE)
# Prices are read into this type before multiplying, so the product is computed exactly and
# rounded (half up) only once, to REVENUE_SCALE places.
_PRICE_TYPE = DecimalType(38, 10)
_COUNT_TYPE = DecimalType(20, 0)
# Dividends are narrowed to 28 digits so that a division by a count keeps 12 or more decimals.
_DIVIDEND_PRECISION = 28


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_line(
    date: str | Column = "InvoiceDate",
    quantity: str | Column = "Quantity",
    price: str | Column = "UnitPrice",
) -> Column:
    """A line counts as a purchase when it is dated and both quantity and price are positive.

    A NULL quantity or price makes the test NULL, which ``where`` and ``when`` treat as
    false.  Kept as a plain conjunction of source-column comparisons so Spark can push it
    into the Parquet scan and skip row groups by their statistics.
    """
    return _col(date).isNotNull() & (_col(quantity) > 0) & (_col(price) > 0)


def validity_reason(
    date: str | Column = "InvoiceDate",
    quantity: str | Column = "Quantity",
    price: str | Column = "UnitPrice",
) -> Column:
    """The first validity test a line fails, or ``'valid'``."""
    q, p = _col(quantity), _col(price)
    return (
        F.when(_col(date).isNull(), F.lit("missing_date"))
        .when(q.isNull() | (q <= 0), F.lit("bad_quantity"))
        .when(p.isNull() | (p <= 0), F.lit("bad_price"))
        .otherwise(F.lit("valid"))
    )


def line_revenue_exact(
    quantity: str | Column = "Quantity", price: str | Column = "UnitPrice"
) -> Column:
    """Quantity x price as an exact decimal (NULL when either is NULL)."""
    return _col(quantity).cast(_COUNT_TYPE) * _col(price).cast(_PRICE_TYPE)


def line_revenue_rounded(
    quantity: str | Column = "Quantity", price: str | Column = "UnitPrice"
) -> Column:
    """Line revenue as a decimal with four places, rounded half up."""
    return F.round(line_revenue_exact(quantity, price), REVENUE_SCALE).cast(REVENUE_TYPE)


def exact_ratio(numerator: Column, denominator: Column, scale: int = REVENUE_SCALE) -> Column:
    """Decimal numerator (with ``scale`` places) / integer denominator, exact to 12+ decimals.

    NULL when the denominator is 0 or NULL.
    """
    num = numerator.cast(DecimalType(_DIVIDEND_PRECISION, scale))
    return F.try_divide(num, denominator.cast(_COUNT_TYPE))


def cents_decimal(c: str | Column, scale: int = 2) -> Column:
    """A double holding at most ``scale`` decimals (whole cents by default), as an exact
    decimal."""
    return _col(c).cast(DecimalType(18 + scale, scale))


def exact_sum(c: str | Column, scale: int = 2) -> Column:
    """Aggregate: exact sum of a money column held as doubles with ``scale`` decimals."""
    return F.sum(cents_decimal(c, scale))


def exact_mean(c: str | Column, scale: int = 2) -> Column:
    """Aggregate: exact mean of a money column held as doubles, as a decimal (NULLs are
    skipped; NULL when there is no value)."""
    dec = cents_decimal(c, scale)
    return exact_ratio(F.sum(dec), F.count(dec), scale=scale)


def cents(c: Column) -> Column:
    """Round half up to two places and return a double.

    On decimals Spark rounds the exact value; on doubles it rounds the double's shortest
    decimal form, so 2.675 becomes 2.68.
    """
    return F.round(c, 2).cast("double")
