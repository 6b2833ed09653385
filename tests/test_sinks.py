"""Sinks, catalog publishing and the batch job's replace-not-append behaviour."""

import os

import pytest
from pyspark.sql import functions as F

from custvalue import jobs
from custvalue.defaults import AS_OF
from custvalue.operators.segments import preset_model
from custvalue.plans import batch_job, sinks, stages
from custvalue.sources import purchases as src


def test_publish_twice_keeps_only_new_rows(spark, data_root, scratch):
    scored = jobs.scored(spark, os.path.join(data_root, "sf0.01"))
    folder = os.path.join(scratch, "scored 'v1' table")
    # A reserved word, a leading digit and a location with a space and a quote all need
    # quoting in DDL.
    db, table = "select", "2011_scored"
    first = sinks.publish_scored(scored.limit(10), db, table, folder)
    assert first.count() == 10
    second = sinks.publish_scored(scored, db, table, folder)
    assert second.count() == scored.count()
    assert second.select("customer_id").distinct().count() == second.count()
    assert second.where(F.col("kc_monetary_value").isNull()).count() == 0
    audit = sinks.audit_published(spark, db, table).collect()
    assert [r.column_name for r in audit] == list(sinks.SCORED_COLUMNS)
    assert audit[0].non_null == scored.count()


def test_partition_folder_holds_one_segment(spark, data_root, scratch):
    scored = jobs.scored(spark, os.path.join(data_root, "sf0.01"))
    folder = os.path.join(scratch, "by_segment")
    back = sinks.write_partitioned_by_segment(scored, folder)
    assert back.count() == scored.count()
    seg = scored.groupBy("kc_monetary_value").count().orderBy(F.desc("count")).first()
    one = spark.read.parquet(os.path.join(folder, f"kc_monetary_value={seg[0]}"))
    assert one.count() == seg[1]
    expected = scored.where(F.col("kc_monetary_value") == seg[0]).select("customer_id")
    assert one.select("customer_id").subtract(expected).count() == 0


def test_batch_job_rerun_replaces_outputs(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    lines = src.read_purchase_lines(spark, src.table_path(data_dir, "purchase_lines"))
    early = lines.where(F.col("ingested_at") < F.lit("2011-07-01").cast("timestamp_ntz"))
    out, rpt = os.path.join(scratch, "out"), os.path.join(scratch, "rpt")
    first = batch_job.value_and_publish(early.select(*src.PURCHASE_COLUMNS), out, rpt, "rerun_db", "t",
                                        as_of=AS_OF)
    n_first = first.scored(spark).count()
    second = batch_job.run_customer_value_job(
        spark, src.table_path(data_dir, "purchase_lines"), out, rpt, "rerun_db", "t", as_of=AS_OF)
    full = jobs.scored(spark, data_dir)
    got = second.scored(spark)
    assert got.count() == full.count() != n_first
    assert got.exceptAll(full.select(*got.columns)).count() == 0
    report = second.report(spark)
    assert report.count() == full.select("kc_monetary_value").distinct().count()


def test_schema_check_stops_bad_input(spark, scratch):
    path = os.path.join(scratch, "bad_lines")
    spark.createDataFrame([(1, "x")], "CustomerID BIGINT, Quantity STRING").write.parquet(path)
    rows = {r.column_name: r for r in src.input_schema_check(spark, path).collect()}
    assert rows["CustomerID"].usable and not rows["InvoiceDate"].found
    assert not rows["Quantity"].usable and rows["Quantity"].data_type == "string"
    with pytest.raises(ValueError, match="InvoiceDate"):
        batch_job.run_customer_value_job(spark, path, scratch, scratch)


def test_shipped_model_file_is_the_preset(spark, data_root):
    with open(jobs.PRESET_MODEL_FILE) as f:
        assert f.read() == stages.model_to_sql(preset_model(), "valued_customers")
    valued = jobs.valued(spark, os.path.join(data_root, "sf0.01"))
    by_file = stages.score_with_sql_file(spark, valued, jobs.PRESET_MODEL_FILE)
    by_expr = jobs.scored(spark, os.path.join(data_root, "sf0.01"))
    assert by_file.exceptAll(by_expr.select(*by_file.columns)).count() == 0


def test_named_stages_are_queryable(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    views = stages.register_stages(jobs._purchases(spark, data_dir), preset_model(), prefix="t_")
    n = stages.query_stage(spark, f"SELECT count(*) AS n FROM {views['scored_customers']}").first().n
    assert n == jobs.scored(spark, data_dir).count()


def test_scan_casts_other_stored_types(spark, scratch):
    import datetime as dt
    path = os.path.join(scratch, "int_lines")
    # Made-up lines stored with narrower and local-time types.
    spark.createDataFrame(
        [(7, dt.datetime(2011, 5, 1, 10, 0), 3, 2.5)],
        "customerid INT, InvoiceDate TIMESTAMP, Quantity INT, UnitPrice FLOAT",
    ).write.parquet(path)
    df = src.scan_purchases(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "bigint", "timestamp_ntz", "bigint", "double"]
    row = df.first()
    assert (row.CustomerID, row.Quantity, row.UnitPrice) == (7, 3, 2.5)
    assert row.InvoiceDate == dt.datetime(2011, 5, 1, 10, 0)


def test_rerun_over_partial_output(spark, data_root, scratch):
    """A run stopped midway can leave a partial output folder; running again replaces it."""
    data_dir = os.path.join(data_root, "sf0.01")
    out, rpt = os.path.join(scratch, "out"), os.path.join(scratch, "rpt")
    # Made-up leftovers of an interrupted run: a stray file without a success marker.
    stale = os.path.join(out, batch_job.SCORED_DATASET)
    spark.createDataFrame([(1,)], "customer_id BIGINT").write.parquet(stale)
    os.remove(os.path.join(stale, "_SUCCESS"))
    result = batch_job.run_customer_value_job(
        spark, src.table_path(data_dir, "purchase_lines"), out, rpt, as_of=AS_OF)
    full = jobs.scored(spark, data_dir)
    got = result.scored(spark)
    assert got.count() == full.count()
    assert got.exceptAll(full.select(*got.columns)).count() == 0
