"""Hand-derived cases: each row exercises one rule of the valuation or of the segment model."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custvalue.functions.clv import register_clv_function
from custvalue.operators import report, segments, value
from custvalue.operators.value import anchor_date, data_freshness

LINE_SCHEMA = "CustomerID BIGINT, InvoiceDate TIMESTAMP_NTZ, Quantity BIGINT, UnitPrice DOUBLE"


def ts(*a):
    return dt.datetime(*a)


# (customer, time, quantity, price): purpose
PIPELINE_LINES = [
    (1, ts(2011, 12, 1, 9, 0), 2, 10.0),     # ordinary line
    (1, ts(2011, 12, 1, 9, 0), 2, 10.0),     # duplicate adds revenue, not frequency
    (1, ts(2011, 12, 1, 15, 0), 1, 60.0),    # second purchase the same day
    (1, ts(2011, 12, 20, 10, 0), -1, 60.0),  # return: moves freshness, not the anchor
    (2, ts(2010, 12, 1, 8, 0), 10, 100.0),   # negative CLV
    (3, ts(2010, 12, 10, 8, 0), 1, 50.0),    # zero CLV
    (4, ts(2011, 12, 8, 23, 59), 3, 110.0),  # two minutes before the anchor is one day
    (None, ts(2011, 12, 9, 0, 1), 1, 5.0),   # anonymous purchase sets the anchor
    (5, ts(2011, 6, 1, 10, 0), 1, 0.001),    # spend rounds to zero: dropped
    (6, None, 1, 9.0),                       # missing date
    (7, ts(2011, 6, 1, 10, 0), 4, 0.0),      # free item
    (8, ts(2011, 6, 1, 10, 0), 0, 3.0),      # zero quantity
]


@pytest.fixture
def pipeline_lines(spark):
    return spark.createDataFrame(PIPELINE_LINES, LINE_SCHEMA)


def test_valued_customers(pipeline_lines):
    valued = value.customer_clv(pipeline_lines)
    scored = segments.assign_segments(valued)
    got = [
        (r.customer_id, r.frequency, r.recency_now, r.monetary_value, r.avg_revenue,
         r.recency_dt, r.CLV_SQL, r.kc_monetary_value)
        for r in scored.collect()
    ]
    assert got == [
        (2, 1, 4497, 1000.0, 1000.0, 373.0, -22.42, 1),
        (4, 1, 4125, 330.0, 330.0, 1.0, 298.36, 10),
        (1, 2, 4132, 100.0, 33.33, 8.0, 44.33, 5),
        (3, 1, 4488, 50.0, 50.0, 364.0, 0.0, 5),
    ]


def test_clv_udf_is_float_of_sql(pipeline_lines):
    for r in value.customer_clv(pipeline_lines).collect():
        assert abs(r.CLV_UDF - r.CLV_SQL) < 1e-3


def test_anchor_and_freshness(pipeline_lines):
    assert anchor_date(pipeline_lines).first()[0] == ts(2011, 12, 9, 0, 1)
    row = data_freshness(pipeline_lines).first()
    assert row.current_date_for_FRMV_CLV == dt.date(2011, 12, 20)
    assert row.not_today == dt.date(2023, 3, 25)


def test_report_rounds_half_up(pipeline_lines):
    scored = segments.assign_segments(value.value_customers(pipeline_lines))
    got = [tuple(r) for r in report.segment_report(scored).collect()]
    assert got == [(10, 25.0, 298.36, 330.0), (5, 50.0, 22.17, 75.0), (1, 25.0, -22.42, 1000.0)]


def test_empty_and_invalid_only_input(spark):
    invalid = spark.createDataFrame([(1, None, 1, 1.0), (2, ts(2011, 1, 1), -1, 1.0)], LINE_SCHEMA)
    for lines in (spark.createDataFrame([], LINE_SCHEMA), invalid):
        scored = segments.assign_segments(value.value_customers(lines))
        assert scored.count() == 0
        assert report.segment_report(scored).count() == 0


SEGMENT_SCHEMA = ("frequency BIGINT, recency_dt FLOAT, CLV_SQL DOUBLE, avg_revenue DOUBLE, "
                  "dt_first_Invoice DATE, dt_last_Invoice DATE, expected INT")


def d(y, m, day):
    return dt.date(y, m, day)


SEGMENT_CASES = [
    (1, 50.0, 100.0, 50.0, d(2011, 10, 1), d(2011, 10, 20), 4),      # base row
    (7, 50.0, 100.0, 50.0, d(2011, 10, 1), d(2011, 10, 20), 3),      # lower bound
    (10, 50.0, 100.0, 50.0, d(2011, 10, 1), d(2011, 10, 20), 3),     # open bound of 9
    (11, 50.0, 100.0, 50.0, d(2011, 10, 1), d(2011, 10, 20), 9),     # first match wins
    (114, 50.0, 100.0, 50.0, d(2011, 10, 1), d(2011, 10, 20), 9),    # upper bound
    (115, 50.0, 100.0, 50.0, d(2011, 10, 1), d(2011, 10, 20), 4),    # falls through
    (6, 50.0, 100.0, 50.0, d(2010, 12, 5), d(2011, 10, 20), 1),      # first bought in 2010
    (2, 4.0, 100.0, 50.0, d(2011, 10, 1), d(2011, 12, 5), 10),       # wins over 5
    (2, 5.0, 100.0, 50.0, d(2011, 10, 1), d(2011, 12, 4), 5),        # just past 10
    (2, 28.0, 100.0, 50.0, d(2011, 10, 1), d(2011, 11, 11), 4),      # recency gap in 5
    (1, 50.0, 385.02, 50.0, d(2011, 10, 1), d(2011, 10, 20), 4),     # open bound of 2
    (1, 50.0, 902.45, 50.0, d(2011, 10, 1), d(2011, 10, 20), 2),     # upper bound
    (1, 50.0, 902.46, 50.0, d(2011, 10, 1), d(2011, 10, 20), 6),     # just past 2
    (1, 50.0, 7497.29, 50.0, d(2011, 10, 1), d(2011, 10, 20), 6),    # upper bound
    (1, 50.0, 7497.30, 50.0, d(2011, 10, 1), d(2011, 10, 20), 11),   # above every range
    (1, 50.0, -23.86, 50.0, d(2011, 10, 1), d(2011, 10, 20), 4),     # lower bound
    (1, 50.0, -23.87, 50.0, d(2011, 10, 1), d(2011, 10, 20), 11),    # below every range
    (2, 213.0, 100.0, 50.0, d(2011, 2, 8), d(2011, 5, 10), 8),       # all five hold
    (2, 213.0, 280.0, 50.0, d(2011, 2, 8), d(2011, 5, 10), 4),       # CLV gap in 8
    (2, 213.0, 100.0, 50.0, d(2011, 2, 9), d(2011, 5, 10), 4),       # day gap in 8
    (1, 275.0, 100.0, 21.87, d(2011, 3, 9), d(2011, 3, 9), 7),       # upper bound
    (1, 275.0, 100.0, 21.88, d(2011, 3, 9), d(2011, 3, 9), 4),       # just past 7
    (None, None, None, None, None, None, 1),                         # all missing
    (115, 213.0, 100.0, 50.0, None, d(2011, 5, 10), 11),             # NULL first blocks 8
]


def test_segment_boundaries(spark):
    df = spark.createDataFrame(SEGMENT_CASES, SEGMENT_SCHEMA)
    got = segments.assign_segments(df).select("expected", "kc_monetary_value").collect()
    assert [(r.expected, r.kc_monetary_value) for r in got] == [(e[-1], e[-1]) for e in SEGMENT_CASES]


def test_model_from_table_equals_preset(spark, data_root):
    from custvalue.sources.purchases import read_segment_rules, table_path
    rules = read_segment_rules(spark, table_path(f"{data_root}/sf0.01", "segment_rules"))
    assert segments.load_model(rules) == segments.preset_model()


def test_sql_clv_function(spark):
    name = register_clv_function(spark, "clv_fn_test")
    row = spark.sql(
        f"SELECT {name}(100D, 2, 8D) AS a, {name}(100D, 0, 8D) AS b, "
        f"{name}(100D, 2, 8D, 0.2D) AS c, {name}(NULL, 2, 8D) AS e"
    ).first()
    assert abs(row.a - 44.33) < 1e-4 and row.b is None and abs(row.c - 40.64) < 1e-4
    assert row.e is None


def test_rule_validation_flags_problems(spark):
    # A made-up broken model: a gap in the order, no catch-all, an empty interval, a closed
    # flag without its bound, two segments on one rule and an unknown feature.
    rows = [
        ("bad", 1, 1, "frequency", 5.0, True, 1.0, True, False),
        ("bad", 1, 2, "recency_dt", None, True, 3.0, True, False),
        ("bad", 3, 3, "colour", 1.0, True, 2.0, True, True),
        ("bad", 3, 3, "colour", 2.0, True, 3.0, True, False),
        ("good", 1, 1, "frequency", 1.0, True, 1.0, True, False),
        ("good", 2, 2, None, None, None, None, None, False),
    ]
    from custvalue.sources.purchases import RULE_SCHEMA
    out = {r.model_id: r for r in segments.validate_segment_rules(
        spark.createDataFrame(rows, RULE_SCHEMA)).collect()}
    assert out["good"].valid and out["good"].problems == [] and out["good"].rules == 2
    assert out["bad"].problems == sorted([
        "order_gap", "no_catch_all", "mixed_null_flag", "empty_interval", "flag_mismatch",
        "segment_conflict", "unknown_feature"])
    assert not out["bad"].valid
