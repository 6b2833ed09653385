"""Interval membership and ordered-rule evaluation as Column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Interval:
    """An interval of a numeric feature.  A ``None`` bound is unbounded on that side."""

    lower: float | None = None
    lower_closed: bool = True
    upper: float | None = None
    upper_closed: bool = True

    @property
    def is_value(self) -> bool:
        """Whether the interval holds a single value."""
        return self.lower is not None and self.lower == self.upper and self.lower_closed and self.upper_closed

    def contains(self, x: Column) -> Column:
        """Boolean column; NULL when ``x`` is NULL."""
        tests = []
        if self.lower is not None:
            lo = F.lit(float(self.lower))
            tests.append(x >= lo if self.lower_closed else x > lo)
        if self.upper is not None:
            hi = F.lit(float(self.upper))
            tests.append(x <= hi if self.upper_closed else x < hi)
        if not tests:
            # Unbounded on both sides: every value lies in it, a missing value does not.
            return F.when(x.isNotNull(), F.lit(True))
        out = tests[0]
        for t in tests[1:]:
            out = out & t
        return out


def in_ranges(x: Column, intervals: Iterable[Interval]) -> Column:
    """True when ``x`` lies in any interval; NULL-safe (a NULL ``x`` gives false)."""
    parts = [iv.contains(x) for iv in intervals]
    if not parts:
        return F.lit(False)
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return F.coalesce(out, F.lit(False))


def in_values(x: Column, values: Iterable[float], tol: float = 1e-8) -> Column:
    """True when ``x`` is within ``tol`` of any value (false for NULL ``x``)."""
    vals = list(values)
    if not vals:
        return F.lit(False)
    out = None
    for v in vals:
        t = F.abs(x - F.lit(float(v))) <= F.lit(tol)
        out = t if out is None else (out | t)
    return F.coalesce(out, F.lit(False))


def or_missing(cond: Column, x: Column) -> Column:
    """Let a condition also accept a NULL value."""
    return F.coalesce(cond, F.lit(False)) | x.isNull()


def first_match(rules: Sequence[tuple[Column, int]], default: int | None = None) -> Column:
    """Label of the first rule whose condition holds, else ``default``.

    ``rules`` is an ordered sequence of ``(condition, label)`` pairs.  Compiles to one
    ``CASE WHEN`` expression, evaluated row by row inside generated code.
    """
    if not rules:
        return F.lit(default).cast("int")
    cond, label = rules[0]
    out = F.when(cond, F.lit(label))
    for cond, label in rules[1:]:
        out = out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)).cast("int")
