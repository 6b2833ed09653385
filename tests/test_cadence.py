"""Purchase gaps against a brute-force computation over the collected purchase times."""

import math
import os
import statistics

import pytest

from custvalue import jobs
from custvalue.operators.cadence import purchase_gaps, repeat_purchase_interval


def test_gaps_and_medians_match_brute_force(spark, data_root):
    lines = jobs._purchases(spark, os.path.join(data_root, "odd"))
    valid = lines.where("InvoiceDate IS NOT NULL AND Quantity > 0 AND UnitPrice > 0 "
                        "AND CustomerID IS NOT NULL")
    times = {}
    for r in valid.select("CustomerID", "InvoiceDate").distinct().collect():
        times.setdefault(r.CustomerID, []).append(r.InvoiceDate)
    expected = {}
    for c, ts in times.items():
        ts.sort()
        expected[c] = [(b - a).total_seconds() / 86400 for a, b in zip(ts, ts[1:])]
    got_gaps = {}
    for r in purchase_gaps(lines).collect():
        got_gaps.setdefault(r.customer_id, []).append(r.gap_days)
    assert set(got_gaps) == {c for c, g in expected.items() if g}
    for c, g in got_gaps.items():
        assert sorted(g) == pytest.approx(sorted(expected[c]), rel=1e-12)
    result = {r.customer_id: r for r in repeat_purchase_interval(lines).collect()}
    assert set(result) == {c for c, g in expected.items() if g}
    for c, r in result.items():
        g = sorted(expected[c])
        assert r.purchase_times == len(g) + 1
        assert math.isclose(r.mean_gap_days, sum(g) / len(g), rel_tol=1e-12)
        assert math.isclose(r.median_gap_days, statistics.median(g), rel_tol=1e-12)


def test_interval_by_segment_matches_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    intervals = jobs.repeat_purchase_interval(spark, data_dir).toPandas()
    scored = jobs.scored(spark, data_dir).select("customer_id", "kc_monetary_value").toPandas()
    merged = intervals.merge(scored, on="customer_id")
    got = {r.cluster_number: r for r in jobs.repeat_interval_by_segment(spark, data_dir).collect()}
    assert set(got) == set(merged.kc_monetary_value)
    for seg, part in merged.groupby("kc_monetary_value"):
        values = sorted(part.median_gap_days)
        r = got[seg]
        assert r.customers == len(values)
        assert math.isclose(r.median_gap_days, statistics.median(values), rel_tol=1e-12)
        assert math.isclose(r.mean_of_median_gap_days, sum(values) / len(values), rel_tol=1e-9)
