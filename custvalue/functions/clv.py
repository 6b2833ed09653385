"""Customer lifetime value formulas as Column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from custvalue.defaults import DISCOUNT, HORIZON_DAYS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _val(v: float | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def clv(
    monetary: str | Column = "monetary_value",
    frequency: str | Column = "frequency",
    recency: str | Column = "recency_dt",
    discount: float | Column = DISCOUNT,
    horizon: int = HORIZON_DAYS,
) -> Column:
    """Lifetime value: spend per purchase, decayed linearly over the horizon, discounted.

    ``round((m / f) * (1 - (r + 1) / horizon) / (1 + discount), 2)`` in double precision,
    rounded half up.  The value is 0 at ``r = horizon - 1`` days and negative after that; it
    is deliberately not clamped, because segment rules test negative values.  NULL when an
    input is NULL or the frequency is 0.
    """
    per_purchase = F.try_divide(_col(monetary).cast("double"), _col(frequency))
    decay = F.lit(1.0) - (_col(recency).cast("double") + F.lit(1.0)) / F.lit(float(horizon))
    return F.round(per_purchase * decay / (F.lit(1.0) + _val(discount)), 2)


def retention_clv(
    revenue_per_purchase: str | Column,
    lifetime_years: str | Column,
    acquisition_cost: str | Column,
    discount: str | Column,
    retention: str | Column,
) -> Column:
    """Retention-based CLV: ``(revenue * lifetime - cost) / (1 + discount - retention)``.

    Rounded half up to cents; NULL when an input is NULL or the denominator is 0.
    """
    numerator = _col(revenue_per_purchase) * _col(lifetime_years) - _col(acquisition_cost)
    denominator = F.lit(1.0) + _col(discount) - _col(retention)
    return F.round(F.try_divide(numerator, denominator), 2)


def simple_clv(
    purchase_value: str | Column,
    purchases_per_year: str | Column,
    years: float | Column = 3.0,
) -> Column:
    """Simple CLV: purchase value x purchases per year x years, rounded half up to cents."""
    return F.round(_col(purchase_value) * _col(purchases_per_year) * _val(years), 2)


_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def register_clv_function(
    spark: SparkSession,
    name: str = "customer_clv_fn",
    default_discount: float = DISCOUNT,
    horizon: int = HORIZON_DAYS,
) -> str:
    """Register the CLV formula as a SQL function callable from any query of the session.

    The function is ``name(monetary DOUBLE, frequency BIGINT, recency DOUBLE,
    discount DOUBLE DEFAULT <default_discount>) RETURNS FLOAT``.  It is a SQL function, not a
    Python UDF, so Spark inlines it into generated code instead of shipping rows to Python.
    It returns NULL when an input is NULL or the frequency is 0.
    """
    if not _IDENT.match(name):
        raise ValueError(f"not a plain SQL function name: {name!r}")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(
            monetary DOUBLE, frequency BIGINT, recency DOUBLE,
            discount DOUBLE DEFAULT {float(default_discount)!r})
        RETURNS FLOAT
        RETURN CAST(round(try_divide(monetary, frequency)
                          * (1.0D - (recency + 1.0D) / {float(horizon)!r}D)
                          / (1.0D + discount), 2) AS FLOAT)
        """
    )
    return name
