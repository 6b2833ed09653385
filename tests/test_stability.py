"""Segment stability against two snapshots valued independently from filtered lines."""

import datetime as dt
import os

from pyspark.sql import functions as F

from custvalue import jobs
from custvalue.operators.segments import assign_segments
from custvalue.operators.value import value_customers


def test_stability_matches_independent_snapshots(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    lines = jobs._purchases(spark, data_dir)
    model = jobs.preset(spark, data_dir)

    def snapshot(cut):
        part = lines.where(F.col("InvoiceDate") < F.lit(cut))
        return {r.customer_id: r.kc_monetary_value
                for r in assign_segments(value_customers(part), model).collect()}

    may, june = snapshot(dt.datetime(2011, 6, 1)), snapshot(dt.datetime(2011, 7, 1))
    expected = {}
    for c, seg in may.items():
        if c in june:
            n, k = expected.get(seg, (0, 0))
            expected[seg] = (n + 1, k + (june[c] == seg))
    got = {r.cluster_number: (r.customers, r.kept)
           for r in jobs.segment_stability(spark, data_dir).collect()
           if r.snapshot_month == dt.date(2011, 6, 1)}
    assert got == expected
