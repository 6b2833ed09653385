"""Forecasts against what customers then did, and against changes they must not react to."""

import datetime
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from custvalue import jobs
from custvalue.operators.forecast import forecast_spend, predict_returning
from custvalue.operators.value import valid_customers
from custvalue.sources.purchases import scan_purchases, table_path


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.1")


def real(folder, cut, days):
    """Per customer with earlier spend: purchase times, spend before the cut and spend within ``days``."""
    return duckdb.sql(f"""
        WITH v AS (SELECT CustomerID AS c, InvoiceDate AS t, Quantity * UnitPrice AS r
                   FROM '{folder}/purchase_lines.parquet'
                   WHERE Quantity > 0 AND UnitPrice > 0 AND CustomerID IS NOT NULL
                     AND InvoiceDate < TIMESTAMP '{cut}' + INTERVAL {days} DAY)
        SELECT c, count(DISTINCT t) FILTER (t < TIMESTAMP '{cut}'),
               sum(r) FILTER (t < TIMESTAMP '{cut}'),
               coalesce(sum(r) FILTER (t >= TIMESTAMP '{cut}'), 0)
        FROM v GROUP BY c HAVING min(t) < TIMESTAMP '{cut}'""").fetchall()


def well_ordered(scores, returned):
    """Share of pairs of a returning and another customer in which the former scores higher."""
    ordered = sorted(zip(scores, returned))
    better, others, i = 0.0, 0, 0
    while i < len(ordered):
        same, j = [], i
        while j < len(ordered) and ordered[j][0] == ordered[i][0]:
            same.append(ordered[j][1])
            j += 1
        stayed = len(same) - sum(same)
        better += sum(same) * (others + stayed / 2)
        others, i = others + stayed, j
    return better / (sum(returned) * others)


def test_return_chances_are_calibrated_and_well_ordered(spark, folder):
    chances = dict(jobs.predict_returning_customers(spark, folder).collect())
    assert len(chances) > 1000 and all(0 <= p <= 1 for p in chances.values())
    earlier = real(folder, "2011-08-02", 60)
    share = sum(later > 0 for *_, later in earlier) / len(earlier)
    assert abs(sum(chances.values()) / len(chances) - share) < 0.1
    rows = [r for r in real(folder, "2011-10-01", 60) if r[0] in chances]
    returned = [later > 0 for *_, later in rows]
    by_frequency = well_ordered([r[1] for r in rows], returned)
    assert well_ordered([chances[r[0]] for r in rows], returned) > by_frequency


def test_expected_spend_is_close_to_later_spend(spark, folder):
    expected = dict(jobs.forecast_customer_spend(spark, folder).collect())
    rows = [r for r in real(folder, "2011-09-01", 90) if r[0] in expected]
    assert len(rows) == len(expected) > 1000 and min(expected.values()) >= 0
    total = sum(r[3] for r in rows)
    assert 0.7 < sum(expected.values()) / total < 1.4
    tenth = len(rows) // 10
    brings = lambda key: sum(r[3] for r in sorted(rows, key=key, reverse=True)[:tenth]) / total
    assert brings(lambda r: expected[r[0]]) > brings(lambda r: r[2]) - 0.02
    assert sum(abs(expected[r[0]] - r[3]) for r in rows) < 0.75 * total


@pytest.mark.parametrize("forecast", [predict_returning, forecast_spend])
def test_forecasts_never_look_beyond_the_cut(spark, data_root, forecast):
    lines = scan_purchases(spark, table_path(os.path.join(data_root, "sf0.01"), "purchase_lines"))
    cut = datetime.datetime(2011, 9, 1)
    before = lines.where(F.col("InvoiceDate") < F.lit(cut))
    rows = sorted(forecast(lines, cut).collect())
    assert rows == sorted(forecast(before.repartition(7), cut).collect())
    assert {r[0] for r in rows} == {r[0] for r in valid_customers(before).collect()}


def test_forecasts_without_an_earlier_history(spark):
    """Made up: one customer whose only purchase is too recent to learn from."""
    lines = spark.sql("""SELECT 1L AS CustomerID, TIMESTAMP_NTZ '2011-08-30 10:00:00' AS InvoiceDate,
                                2L AS Quantity, 5.0D AS UnitPrice""")
    cut = datetime.datetime(2011, 9, 1)
    assert predict_returning(lines, cut).collect() == [(1, 0.5)]
    assert forecast_spend(lines, cut).collect() == [(1, 9.78)]
    assert predict_returning(lines.limit(0), cut).count() == forecast_spend(lines.limit(0), cut).count() == 0
