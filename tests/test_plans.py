"""Physical plans: filters reach the scan, only needed columns are read, and the valuation
runs without Python evaluation or single-partition windows."""

import datetime
import os

from pyspark.sql import functions as F

from custvalue import jobs
from custvalue.operators.breakdown import segment_product_preferences
from custvalue.operators.profile import customer_profile
from custvalue.operators.segments import assign_segments, preset_model
from custvalue.operators.value import value_customers
from custvalue.plans import workspace
from custvalue.plans.batch_job import value_and_publish
from custvalue.plans.curate import distinct_lines
from custvalue.streaming.profile_store import ProfileStore
from custvalue.streaming.purchases import upsert_daily_batches


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_scan_is_pruned_and_filtered(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    lines = jobs._purchases(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_of(customer_profile(lines))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    pushed = scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for test in ("IsNotNull(InvoiceDate)", "GreaterThan(Quantity,0)", "GreaterThan(UnitPrice,0.0)"):
        assert test in pushed
    assert "ReadSchema: struct<Quantity:bigint,InvoiceDate:timestamp_ntz,UnitPrice:double,CustomerID:bigint>" in scan


def test_valuation_stays_in_the_jvm(spark, data_root):
    lines = jobs._purchases(spark, os.path.join(data_root, "sf0.01"))
    for materialized in (True, False):
        scored = assign_segments(value_customers(lines, materialize_profile=materialized),
                                 preset_model())
        scored.collect()
        plan = plan_of(scored)
        assert "EvalPython" not in plan
        assert "Window" not in plan
        # A single-partition step is allowed only above a per-task partial global aggregate
        # (one row per task), as for the recency anchor.
        steps = plan.splitlines()
        for i, step in enumerate(steps):
            if "Exchange SinglePartition" in step:
                below = next(x for x in steps[i + 1:] if "HashAggregate" in x or "Scan" in x)
                assert "HashAggregate(keys=[]" in below and "partial_" in below
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_profile_spreads_a_hot_customer(spark, data_root):
    """The distinct purchase-time count is planned in two levels: the first shuffle is keyed
    by (customer, time), so one customer's lines do not all land in one task."""
    lines = jobs._purchases(spark, os.path.join(data_root, "sf0.01"))
    plan = customer_profile(lines)._jdf.queryExecution().executedPlan().toString()
    exchanges = [x for x in plan.splitlines() if "Exchange hashpartitioning" in x]
    assert any("CustomerID" in x and "InvoiceDate" in x for x in exchanges)


def before_the_shuffle(df) -> list[str]:
    """What every scan of purchase lines goes through before its first shuffle."""
    steps = plan_of(df).splitlines()
    scans = [i for i, step in enumerate(steps) if "FileScan parquet" in step and "purchase_lines" in step]
    assert scans
    shuffles = [max(j for j in range(i) if "Exchange" in steps[j]) for i in scans]
    return [step for first, i in zip(shuffles, scans) for step in steps[first + 1 : i]]


def test_the_copy_audit_keeps_no_file_split_in_memory(spark, data_root):
    steps = before_the_shuffle(jobs.duplicate_line_audit(spark, os.path.join(data_root, "sf0.001")))
    assert not [s for s in steps if "Aggregate" in s or "Sort" in s]


def test_product_preferences_sort_no_lines(spark, data_root):
    lines = jobs._lines(spark, os.path.join(data_root, "sf0.001"))
    members = spark.createDataFrame([(1, 3)], "customer_id bigint, kc_monetary_value int")
    assert not [s for s in before_the_shuffle(segment_product_preferences(lines, members)) if "Sort" in s]


def test_curation_keeps_no_file_split_in_memory(spark, data_root):
    steps = before_the_shuffle(distinct_lines(jobs._lines(spark, os.path.join(data_root, "sf0.001"))))
    assert not [s for s in steps if "Aggregate" in s or "Sort" in s]


def test_a_merge_reads_only_the_purchase_months_it_touches(spark, data_root, scratch):
    lines = jobs._lines(spark, os.path.join(data_root, "sf0.001"))
    store = ProfileStore(spark, scratch)
    assert upsert_daily_batches(store, lines, days_per_merge=150) > 1
    touched = [datetime.date(2011, 3, 1), datetime.date(2011, 4, 1)]
    seen = store.seen_times(touched)
    pushed = plan_of(seen).split("PartitionFilters: [")[1].split("]")[0]
    assert "purchase_month" in pushed
    month_of = F.split(F.input_file_name(), "purchase_month=")[1]
    read = {r[0][:10] for r in seen.select(month_of).distinct().collect()}
    assert read == {m.isoformat() for m in touched}


def test_each_job_scans_the_lines_once(spark, data_root):
    """All but the first pass read what that one has written."""
    for job in (jobs.simple_clv, jobs.recency_at_anchor, jobs.table_summary, jobs.query_named_stage):
        assert "purchase_lines.parquet" not in plan_of(job(spark, os.path.join(data_root, "sf0.001"))), job


def test_a_finished_batch_job_leaves_only_its_outputs(spark, data_root, scratch, monkeypatch):
    lines = jobs._purchases(spark, os.path.join(data_root, "sf0.001"))
    monkeypatch.setattr(workspace, "checkpoint_root", lambda _: f"{scratch}/shared")
    outputs = value_and_publish(lines, f"{scratch}/out", f"{scratch}/report")
    assert outputs.report(spark).count() > 0
    assert os.listdir(f"{scratch}/shared/custvalue") == []
