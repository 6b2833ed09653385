"""Calendar features of purchase times, as tested by segment rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_year(ts: str | Column) -> Column:
    """Day of year, 1 January = 1; time of day is ignored."""
    return F.dayofyear(F.col(ts) if isinstance(ts, str) else ts)


def calendar_features(
    first: str | Column = "dt_first_Invoice", last: str | Column = "dt_last_Invoice"
) -> dict[str, Column]:
    """Year, month, day and day of year of the first purchase; month and day of year of
    the last.  NULL times give NULL features."""
    f = F.col(first) if isinstance(first, str) else first
    l_ = F.col(last) if isinstance(last, str) else last
    return {
        "first_year": F.year(f),
        "first_month": F.month(f),
        "first_day": F.dayofmonth(f),
        "first_doy": F.dayofyear(f),
        "last_month": F.month(l_),
        "last_doy": F.dayofyear(l_),
    }
