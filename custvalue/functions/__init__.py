"""Column builders used by the operators.  They return ``Column`` objects only, so they stay
inside whole-stage code generation and never evaluate Python per row."""

from custvalue.functions.columns import (
    cents,
    exact_mean,
    exact_ratio,
    is_valid_line,
    line_revenue_exact,
    line_revenue_rounded,
    validity_reason,
)
from custvalue.functions.clv import (
    clv,
    register_clv_function,
    retention_clv,
    simple_clv,
)
from custvalue.functions.calendar import calendar_features, day_of_year
from custvalue.functions.intervals import Interval, first_match, in_ranges, in_values, or_missing

__all__ = [
    "Interval",
    "calendar_features",
    "cents",
    "clv",
    "day_of_year",
    "exact_mean",
    "exact_ratio",
    "first_match",
    "in_ranges",
    "in_values",
    "is_valid_line",
    "line_revenue_exact",
    "line_revenue_rounded",
    "or_missing",
    "register_clv_function",
    "retention_clv",
    "simple_clv",
    "validity_reason",
]
