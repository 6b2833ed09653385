"""Approximate queries stay within their error bounds; results ignore partitioning and
invalid lines; helper predicates behave as documented."""

import datetime as dt
import os

from pyspark.sql import functions as F

from custvalue import jobs
from custvalue.functions.intervals import Interval, first_match, in_ranges, in_values, or_missing
from custvalue.operators import profile, value


def test_approx_frequency_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    exact = jobs.purchase_frequency(spark, data_dir)
    approx = jobs.approx_purchase_frequency(spark, data_dir)
    j = exact.join(approx, exact.customer_id.eqNullSafe(approx.customer_id)).select(
        "frequency", "approx_frequency").toPandas()
    assert len(j) == exact.count() == approx.count()
    err = (j.approx_frequency - j.frequency).abs()
    tight = err <= (0.05 * j.frequency).clip(lower=1)
    loose = err <= (0.15 * j.frequency).clip(lower=2)
    assert tight.mean() >= 0.95 and loose.all()


def test_approx_customers_per_segment(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    exact = {r.cluster_number: r.customer_count for r in jobs.segment_counts(spark, data_dir).collect()}
    approx = {r.cluster_number: r.approx_customers
              for r in jobs.approx_customers_per_segment(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 2)


def test_approx_table_summary(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = {(r.column_name, r.statistic): r.value for r in jobs.table_summary(spark, data_dir).collect()}
    approx = {(r.column_name, r.statistic): r.value
              for r in jobs.approx_table_summary(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    lines = jobs._lines(spark, data_dir)
    for (col, stat), v in approx.items():
        if stat.endswith("%"):
            p = int(stat[:-1]) / 100
            n = exact[(col, "count")]
            values = sorted(r[0] for r in lines.where(F.col(col).isNotNull()).select(col).collect())
            assert v in values
            lo = values.index(v)
            hi = len(values) - 1 - values[::-1].index(v)
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
        else:
            assert abs(v - exact[(col, stat)]) <= 1e-9 * max(1.0, abs(exact[(col, stat)]))


def test_approx_tiers_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    exact = jobs.rfm_tiers(spark, data_dir).toPandas().set_index("customer_id")
    approx = jobs.rfm_tiers_approx(spark, data_dir).toPandas().set_index("customer_id")
    valued = jobs.valued(spark, data_dir).toPandas().set_index("customer_id")
    assert set(exact.index) == set(approx.index)
    n = len(valued)
    measures = {"r_tier": -valued.recency_dt.astype(float), "f_tier": valued.frequency.astype(float),
                "m_tier": valued.monetary_value / valued.frequency}
    for tier, v in measures.items():
        below = v.apply(lambda x, s=v: (s < x).sum()) / n
        diff = (approx[tier] - exact[tier]).abs()
        near = below.apply(lambda f: min(abs(f - b) for b in (0.2, 0.4, 0.6, 0.8)) <= 0.01)
        assert (diff <= 1).all()
        assert ((diff == 0) | near).all()
        # Equal values share a tier; tiers never decrease as the measure improves.
        order = v.sort_values().index
        assert approx.loc[order, tier].is_monotonic_increasing


def test_results_ignore_partitioning_and_invalid_lines(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    lines = jobs._purchases(spark, data_dir)
    base = value.value_customers(lines)
    shuffled = value.value_customers(lines.repartition(13, "UnitPrice").sortWithinPartitions("Quantity"))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0
    # Made-up invalid lines: a return, a free item and an undated line for a real customer.
    cid = base.first().customer_id
    junk = spark.createDataFrame(
        [(cid, dt.datetime(2011, 12, 31, 23, 0), -5, 3.0), (cid, dt.datetime(2011, 12, 31, 23, 0), 2, 0.0),
         (cid, None, 1, 1.0), (None, dt.datetime(2011, 12, 31, 23, 0), 0, 1.0)],
        lines.schema)
    with_junk = value.value_customers(lines.unionByName(junk))
    assert base.exceptAll(with_junk).count() == 0 and with_junk.exceptAll(base).count() == 0


def test_one_label_per_customer(spark, data_root):
    scored = jobs.scored(spark, os.path.join(data_root, "sf0.01"))
    assert scored.count() == scored.select("customer_id").distinct().count()
    assert scored.where(F.col("kc_monetary_value").isNull()).count() == 0
    assert scored.where(F.col("recency_dt") < 0).count() == 0
    counts = jobs.segment_counts(spark, os.path.join(data_root, "sf0.01"))
    assert counts.agg(F.sum("customer_count")).first()[0] == scored.count()


def test_predicate_helpers(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (None,), (10.0,)], "x DOUBLE")
    x = F.col("x")
    got = df.select(
        in_ranges(x, [Interval(1.0, False, 5.0, True), Interval(10.0, True, None, True)]).alias("r"),
        in_values(x, [1.0, 10.0]).alias("v"),
        or_missing(x > 4, x).alias("m"),
        first_match([(x > 6, 3), (x > 2, 2)], 1).alias("f"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (False, True, False, 1), (True, False, True, 2), (False, False, True, 1), (True, True, True, 3)]


def test_profile_recency_counts_midnights(spark):
    lines = spark.createDataFrame(
        [(1, dt.datetime(2023, 3, 24, 23, 59), 1, 1.0)],
        "CustomerID BIGINT, InvoiceDate TIMESTAMP_NTZ, Quantity BIGINT, UnitPrice DOUBLE")
    assert profile.customer_profile(lines).first().recency_now == 1
