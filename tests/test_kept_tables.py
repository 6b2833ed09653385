"""Tables that runs extend or replace: the curated lines and the segment timeline."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from custvalue.operators.profile import customer_profile
from custvalue.plans.curate import curate_purchase_lines
from custvalue.plans.sinks import absolute_path
from custvalue.plans.timeline import extend_timeline
from custvalue.plans.versioned import VersionedTable
from custvalue.sources.purchases import read_purchase_lines, table_path


def test_lines_that_land_again_change_nothing(spark, data_root, scratch):
    lines = read_purchase_lines(spark, table_path(os.path.join(data_root, "odd"), "purchase_lines"))
    again = lines.withColumns({
        "Description": F.concat(F.lit(" \t"), F.lower("Description"), F.lit("\r\n")),
        "ingested_at": F.col("ingested_at") + F.expr("INTERVAL 9 DAYS"),
    })
    curate = lambda df, name: curate_purchase_lines(df, f"{scratch}/{name}", f"{scratch}/{name}-invalid")
    once, twice = curate(lines, "once"), curate(lines.unionByName(again), "twice")
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
    same = ("customer_id", "frequency", "dt_first_Invoice", "dt_last_Invoice")
    a, b = (customer_profile(df).select(*same) for df in (once, lines))
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0
    invalid = spark.read.parquet(f"{scratch}/once-invalid")
    assert {r.reason for r in invalid.select("reason").distinct().collect()} <= {
        "missing_date", "bad_quantity", "bad_price"
    }
    assert once.count() + invalid.count() < lines.count()
    assert any(n.startswith("purchase_month=2011-0") for n in os.listdir(f"{scratch}/once"))


def test_periods_close_when_segments_change(spark, scratch):
    """Segments made up for three dates; customer 3 comes later and customer 2 leaves."""
    timeline = VersionedTable(spark, scratch)
    first, second, third = (datetime.date(2011, m, 1) for m in (1, 2, 3))
    scored = lambda *rows: spark.createDataFrame(rows, "customer_id bigint, kc_monetary_value int")
    extend_timeline(timeline, scored((1, 4), (2, 5)), first)
    extend_timeline(timeline, scored((1, 4), (2, 6), (3, 7)), second)
    found = extend_timeline(timeline, scored((1, 9), (3, 7)), third)
    expected = [(1, 4, first, third), (1, 9, third, None), (2, 5, first, second), (2, 6, second, third),
                (3, 7, second, None)]
    order = lambda df: sorted(map(tuple, df.collect()), key=lambda r: r[:3])
    assert order(found) == expected
    assert order(extend_timeline(timeline, scored((1, 9), (3, 7)), third)) == expected
    # A corrected run of the latest date replaces what that date had recorded.
    corrected = order(extend_timeline(timeline, scored((1, 4), (2, 6), (3, 8)), third))
    assert corrected == [(1, 4, first, None), (2, 5, first, second), (2, 6, second, None),
                         (3, 7, second, third), (3, 8, third, None)]
    with pytest.raises(ValueError):
        extend_timeline(timeline, scored((1, 4)), second)


def test_relative_folders_are_registered_where_they_are_written(spark):
    assert absolute_path(spark, "reports/clv") == f"file:{os.getcwd()}/reports/clv"
