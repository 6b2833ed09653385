"""Column formulas against plain Python on many generated inputs."""

import decimal
import random

from pyspark.sql import functions as F

from custvalue.functions.clv import clv
from custvalue.functions.intervals import Interval, in_ranges


def half_up(x: float) -> float:
    """Round half up on the shortest decimal form of a double."""
    return float(decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP))


def test_clv_matches_python(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(2000):
        m = round(rng.uniform(0.01, 50_000), 2)
        f = rng.randint(1, 300)
        r = float(rng.randint(0, 800))
        rows.append((m, f, r))
    df = spark.createDataFrame(rows, "m DOUBLE, f BIGINT, r FLOAT")
    got = df.select("m", "f", "r", clv("m", "f", "r").alias("c")).collect()
    for row in got:
        expected = half_up((row.m / row.f) * (1 - (row.r + 1) / 365) / (1 + 0.1))
        assert row.c == expected, row


def test_in_ranges_matches_python(spark):
    rng = random.Random(11)
    cases = []
    for _ in range(300):
        lo = rng.choice([None, float(rng.randint(-5, 5))])
        hi = rng.choice([None, float(rng.randint(-5, 5))])
        iv = (lo, rng.random() < 0.5, hi, rng.random() < 0.5)
        x = rng.choice([None, float(rng.randint(-6, 6))])
        cases.append((x, *iv))
    df = spark.createDataFrame(cases, "x DOUBLE, lo DOUBLE, lc BOOLEAN, hi DOUBLE, hc BOOLEAN")
    rows = df.collect()
    exprs = [in_ranges(F.col("x"), [Interval(r.lo, r.lc, r.hi, r.hc)]).alias(f"t{i}")
             for i, r in enumerate(rows)]
    got = df.select(*exprs).collect()
    for i, r in enumerate(rows):
        expected = r.x is not None and (r.lo is None or (r.x >= r.lo if r.lc else r.x > r.lo)) and (
            r.hi is None or (r.x <= r.hi if r.hc else r.x < r.hi))
        own = got[i][f"t{i}"]
        assert own == expected, (r, own)
