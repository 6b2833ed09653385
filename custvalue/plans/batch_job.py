"""The batch valuation job: purchase lines in; scored customers, segment report and a
published catalog table out.

The scored rows are computed once and written; the report is computed from the written
folder, so the valuation plan never runs twice.  Every output is replaced on each run, so a
stopped run can be started again and ends with the same outputs.
"""

from __future__ import annotations

import datetime

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from custvalue.defaults import DISCOUNT
from custvalue.operators.report import order_segments, segment_report
from custvalue.operators.segments import SegmentModel, assign_segments, preset_model
from custvalue.operators.value import value_customers
from custvalue.plans.sinks import SCORED_COLUMNS, publish_table, write_parquet
from custvalue.plans.workspace import temporary_tables
from custvalue.sources.purchases import require_purchase_columns, scan_purchases

SCORED_DATASET = "Customer_CLV.parquet"
REPORT_DATASET = "RPT_Customer_CLV.parquet"


@dataclass(frozen=True)
class JobOutputs:
    scored_path: str
    report_path: str
    table: str | None

    def scored(self, spark: SparkSession) -> DataFrame:
        if self.table:
            return spark.table(self.table)
        return spark.read.parquet(self.scored_path)

    def report(self, spark: SparkSession) -> DataFrame:
        return order_segments(spark.read.parquet(self.report_path))


def _join(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def value_and_publish(
    lines: DataFrame,
    output_dir: str,
    report_dir: str,
    database: str | None = None,
    table: str | None = None,
    model: SegmentModel | None = None,
    as_of: datetime.date | None = None,
    discount: float = DISCOUNT,
) -> JobOutputs:
    """Value and segment ``lines``, write scored rows and the report, publish the table.

    Current recency counts to ``as_of``, today if none is given."""
    as_of = as_of or datetime.date.today()
    spark = lines.sparkSession
    model = preset_model() if model is None else model
    with temporary_tables(spark):
        scored = assign_segments(value_customers(lines, as_of, discount), model).select(*SCORED_COLUMNS)
        scored_path = write_parquet(scored, _join(output_dir, SCORED_DATASET))
    name = publish_table(spark, database, table, scored_path) if database and table else None
    written = spark.read.parquet(scored_path)
    # The report has one row per reached segment; one ordered file keeps it readable as is.
    report_path = write_parquet(segment_report(written).coalesce(1), _join(report_dir, REPORT_DATASET))
    return JobOutputs(scored_path, report_path, name)


def run_customer_value_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    report_dir: str,
    database: str | None = None,
    table: str | None = None,
    model: SegmentModel | None = None,
    as_of: datetime.date | None = None,
    discount: float = DISCOUNT,
) -> JobOutputs:
    """Run the job over the Parquet purchase lines at ``input_path`` (file, folder or
    object-store URI).  Only the four purchase columns are read; the input schema is
    checked first and a missing or unusable column stops the run with a clear error."""
    require_purchase_columns(spark.read.parquet(input_path).schema)
    lines = scan_purchases(spark, input_path)
    return value_and_publish(lines, output_dir, report_dir, database, table, model, as_of, discount)
