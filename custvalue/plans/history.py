"""The segment report of every run, kept under its run date.

The history is a Parquet table with one folder per run date.  A run replaces the folder of its own
date and touches no other, so a repeated run leaves all earlier reports as they were.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.operators.segments import SegmentModel
from custvalue.plans.batch_job import JobOutputs, value_and_publish

HISTORY_SCHEMA = (
    "cluster_number INT, percent_of_customers DOUBLE, avg_clv DOUBLE, avg_monetary_value DOUBLE, "
    "run_date DATE"
)


def record_report(report: DataFrame, history_dir: str, run_date: datetime.date) -> None:
    """Keep ``report`` as the one of ``run_date``; an empty report leaves that date without rows."""
    columns = ["cluster_number", "percent_of_customers", "avg_clv", "avg_monetary_value"]
    path = f"{history_dir.rstrip('/')}/run_date={run_date.isoformat()}"
    report.select(*columns).coalesce(1).write.mode("overwrite").parquet(path)


def report_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """All kept reports, ``run_date`` first."""
    kept = spark.read.schema(HISTORY_SCHEMA).parquet(history_dir)
    return kept.select("run_date", *[c for c in kept.columns if c != "run_date"])


def run_and_record(
    lines: DataFrame,
    output_dir: str,
    report_dir: str,
    history_dir: str,
    run_date: datetime.date | None = None,
    model: SegmentModel | None = None,
) -> JobOutputs:
    """Run the batch job over the lines of ``lines`` (with ``ingested_at``) that had landed before
    ``run_date``, today if none is given, and keep its report."""
    run_date = run_date or datetime.date.today()
    spark = lines.sparkSession
    start = F.lit(run_date.isoformat()).cast("timestamp_ntz")
    landed = lines.where(F.col("ingested_at") < start)
    outputs = value_and_publish(landed, output_dir, report_dir, model=model, as_of=run_date)
    record_report(outputs.report(spark), history_dir, run_date)
    return outputs


def months_after_landing(lines: DataFrame) -> list[datetime.date]:
    """The first day of the month after each month in which lines landed, ascending: the dates of a
    monthly run."""
    month = F.add_months(F.trunc("ingested_at", "month"), 1)
    found = lines.where("ingested_at is not null").select(month.alias("month")).distinct().collect()
    return sorted(r.month for r in found)
