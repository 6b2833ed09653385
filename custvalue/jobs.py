"""Ready-to-run jobs over a data folder.

Each function takes a ``SparkSession`` and a folder holding one ``<table>.parquet`` per
table (``purchase_lines``, ``segment_rules``, ``customer_accounts``, ``market_assumptions``,
``purchase_feed``) and returns a DataFrame.  They wire the readers to the operators with the
defaults of the shipped model: discount 0.1, run date 2023-03-25 and model ``preset_2011``.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.defaults import AS_OF, PRESET_MODEL_ID
from custvalue.functions.clv import register_clv_function
from custvalue.operators import accounts as acc
from custvalue.operators import backtest as bt
from custvalue.operators import breakdown as bd
from custvalue.operators import cadence as cd
from custvalue.operators import cohorts as co
from custvalue.operators import forecast as fo
from custvalue.operators import learning as lr
from custvalue.operators import lines as ln
from custvalue.operators import profile as pr
from custvalue.operators import report as rp
from custvalue.operators import returns as rt
from custvalue.operators import segments as sg
from custvalue.operators import stats as st
from custvalue.operators import tiers as tr
from custvalue.operators import value as va
from custvalue.plans import batch_job as bj
from custvalue.plans import curate as cu
from custvalue.plans import history as hi
from custvalue.plans import sinks as sk
from custvalue.plans import snapshots as sn
from custvalue.plans import stages as stg
from custvalue.plans import timeline as tl
from custvalue.plans import workspace as ws
from custvalue.plans.versioned import VersionedTable
from custvalue.sources import feed as fd
from custvalue.streaming import feed as sf
from custvalue.streaming import purchases as sp
from custvalue.streaming.profile_store import STREAM_PROFILE_COLUMNS, ProfileStore
from custvalue.sources import purchases as src


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_purchase_lines(spark, src.table_path(data_dir, "purchase_lines"))


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.scan_purchases(spark, src.table_path(data_dir, "purchase_lines"))


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_segment_rules(spark, src.table_path(data_dir, "segment_rules"))


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_accounts(spark, src.table_path(data_dir, "customer_accounts"))


def _markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_markets(spark, src.table_path(data_dir, "market_assumptions"))


def preset(spark: SparkSession, data_dir: str) -> sg.SegmentModel:
    """The shipped model as held in the folder's rule table."""
    return sg.load_model(_rules(spark, data_dir), PRESET_MODEL_ID)


def valued(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.value_customers(_purchases(spark, data_dir), AS_OF)


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.assign_segments(valued(spark, data_dir), preset(spark, data_dir))


# Input, validity and line-level audits -------------------------------------------------

def scan_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _purchases(spark, data_dir)


def input_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.input_schema_check(spark, src.table_path(data_dir, "purchase_lines"))


def valid_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.valid_lines(_lines(spark, data_dir))


def invalid_line_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.invalid_line_breakdown(_lines(spark, data_dir))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.line_revenue(_purchases(spark, data_dir))


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.duplicate_line_audit(_lines(spark, data_dir))


def anonymous_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.anonymous_revenue_share(_purchases(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the purchase lines as stored (all their columns, not just the
    declared ones)."""
    return st.table_shape(spark.read.parquet(src.table_path(data_dir, "purchase_lines")))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.table_summary(_lines(spark, data_dir))


def approx_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_table_summary(_lines(spark, data_dir))


# Profiles ----------------------------------------------------------------------------

def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.customer_profile(_purchases(spark, data_dir), AS_OF)


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.purchase_frequency(_purchases(spark, data_dir))


def approx_purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_purchase_frequency(_purchases(spark, data_dir))


def customer_monetary_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.customer_monetary_value(_purchases(spark, data_dir))


def customer_avg_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.customer_avg_revenue(_purchases(spark, data_dir))


def customer_purchase_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.customer_purchase_span(_purchases(spark, data_dir))


def customer_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.customer_item_stats(_purchases(spark, data_dir))


def recency_now(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.recency_now(_purchases(spark, data_dir), AS_OF)


# Valuation ---------------------------------------------------------------------------

def anchor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.anchor_date(_purchases(spark, data_dir))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.data_freshness(_purchases(spark, data_dir), AS_OF)


def recency_at_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.recency_at_anchor(_purchases(spark, data_dir))


def valid_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.valid_customers(_purchases(spark, data_dir), AS_OF)


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.customer_clv(_purchases(spark, data_dir), AS_OF)


def top_spending_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.top_spending_customers(valued(spark, data_dir), 3)


def clv_discount_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.clv_discount_sweep(valued(spark, data_dir))


def simple_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = ws.materialize(customer_profile(spark, data_dir))
    return va.simple_clv(va.value_profiles(profile), 3.0, va.anchor_of(profile))


def retention_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.retention_clv(
        valued(spark, data_dir), _accounts(spark, data_dir), _markets(spark, data_dir)
    )


def clv_by_acquisition_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.clv_by_acquisition_channel(valued(spark, data_dir), _accounts(spark, data_dir))


def lines_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.lines_without_account(_purchases(spark, data_dir), _accounts(spark, data_dir))


def customers_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.customers_without_lines(_purchases(spark, data_dir), _accounts(spark, data_dir))


# Segments and reports ------------------------------------------------------------------

def segment_rule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.segment_rule_features(valued(spark, data_dir))


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(spark, data_dir)


def assign_segments_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    models = sg.load_models(_rules(spark, data_dir))
    return sg.assign_segments_by_model(valued(spark, data_dir), models)


def segment_rule_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.segment_rule_trace(valued(spark, data_dir), preset(spark, data_dir))


def segment_rules_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.validate_segment_rules(_rules(spark, data_dir))


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.segment_stats(scored(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.segment_counts(scored(spark, data_dir))


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.segment_report(scored(spark, data_dir))


def segment_report_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.segment_report_by_country(scored(spark, data_dir), _accounts(spark, data_dir))


def approx_customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_customers_per_segment(scored(spark, data_dir))


def rfm_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.rfm_tiers(valued(spark, data_dir))


def rfm_tiers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.rfm_tiers_approx(valued(spark, data_dir))


def rfm_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.rfm_by_segment(scored(spark, data_dir))


def clv_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CLV SQL function applied with its default discount and with 0.2."""
    name = register_clv_function(spark)
    return valued(spark, data_dir).selectExpr(
        "customer_id",
        f"{name}(monetary_value, frequency, recency_dt) AS clv_default",
        f"{name}(monetary_value, frequency, recency_dt, 0.2D) AS clv_discount_20",
    )


# Snapshots ---------------------------------------------------------------------------

MID_YEAR_CUT = datetime.datetime(2011, 7, 1)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return sn.segment_migration(_purchases(spark, data_dir), preset(spark, data_dir), MID_YEAR_CUT)


def segment_share_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return sn.segment_share_by_month_end(
        _purchases(spark, data_dir), preset(spark, data_dir),
        datetime.date(2010, 12, 1), datetime.date(2011, 12, 1),
    )


# Whole jobs, sinks and catalog -----------------------------------------------------------

PUBLISH_DATABASE = "customer_value"
PUBLISH_TABLE = "customer_clv"


def run_batch_job(spark: SparkSession, data_dir: str, work: str | None = None) -> bj.JobOutputs:
    """The batch job over the folder's purchase lines, writing under a fresh work folder in
    the shared checkpoint area and publishing ``customer_value.customer_clv``."""
    work = work or ws.scratch_path(spark, "customer_value_batch_job")
    return bj.run_customer_value_job(
        spark,
        src.table_path(data_dir, "purchase_lines"),
        f"{work}/output",
        f"{work}/report",
        PUBLISH_DATABASE,
        PUBLISH_TABLE,
        preset(spark, data_dir),
        as_of=AS_OF,
    )


def customer_value_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_batch_job(spark, data_dir).scored(spark)


def segment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_batch_job(spark, data_dir).report(spark)


def publish_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = ws.scratch_path(spark, "published_scored")
    return sk.publish_scored(scored(spark, data_dir), PUBLISH_DATABASE, PUBLISH_TABLE, folder)


def audit_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    publish_scored_table(spark, data_dir)
    return sk.audit_published(spark, PUBLISH_DATABASE, PUBLISH_TABLE)


def publish_partitioned_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = ws.scratch_path(spark, "scored_by_segment")
    return sk.write_partitioned_by_segment(scored(spark, data_dir), folder)


def query_named_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers every stage as a view and runs an analyst's query over two of them."""
    views = stg.register_stages(_purchases(spark, data_dir), preset(spark, data_dir))
    return stg.query_stage(
        spark,
        f"""
        SELECT s.kc_monetary_value AS cluster_number, count(*) AS customers,
               round(avg(s.CLV_SQL), 2) AS avg_clv,
               sum(p.frequency) AS purchases
        FROM {views['scored_customers']} s
        JOIN {views['customer_profiles']} p ON p.customer_id = s.customer_id
        GROUP BY s.kc_monetary_value
        """,
    )


# The shipped model as a SQL file, for deployments that keep models as reviewed SQL.
PRESET_MODEL_FILE = os.path.join(os.path.dirname(__file__), "models", "preset_2011.sql")


def score_with_model_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the folder's preset model to a SQL file, then scores valued customers with
    that file (a CASE query over a named view)."""
    path = stg.export_model_sql(spark, preset(spark, data_dir), ws.scratch_path(spark, "model_sql"))
    return stg.score_with_sql_file(spark, valued(spark, data_dir), path)


# Purchase feed -----------------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.read_feed(spark, src.table_path(data_dir, "purchase_feed"))


def quarantine_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.quarantine_feed_messages(_feed(spark, data_dir))


def feed_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.feed_redelivery_audit(_feed(spark, data_dir))


def feed_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.feed_late_arrivals(fd.feed_lines(_feed(spark, data_dir)))


def customer_value_all_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store lines and web-feed lines valued together as one purchase history."""
    columns = src.PURCHASE_COLUMNS
    store = _purchases(spark, data_dir).select(*columns)
    web = fd.feed_lines(_feed(spark, data_dir)).select(*columns)
    lines = store.unionByName(web)
    return sg.assign_segments(va.value_customers(lines, AS_OF), preset(spark, data_dir))


# Streams over landed lines -----------------------------------------------------------

def _stream_source(data_dir: str, name: str) -> str:
    """A pattern that only the table's own path matches: streams accept a pattern for a single
    file as well as for a folder of files."""
    return f"{src.table_path(data_dir, name)[:-1]}[t]"


def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.read_line_stream(spark, _stream_source(data_dir, "purchase_lines"))


def _streamed_store(spark: SparkSession, data_dir: str) -> ProfileStore:
    work = ws.scratch_path(spark, "stream_customer_profiles")
    store = ProfileStore(spark, f"{work}/store")
    return sp.stream_customer_profiles(_line_stream(spark, data_dir), store, f"{work}/checkpoint")


def stream_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.stream_profiles_table(_streamed_store(spark, data_dir))


def stream_snapshot_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.score_snapshot(_streamed_store(spark, data_dir), preset(spark, data_dir))


def stream_valid_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = ws.scratch_path(spark, "stream_valid_line_counts")
    return sp.stream_valid_line_counts(
        _line_stream(spark, data_dir), VersionedTable(spark, f"{work}/counts"), f"{work}/checkpoint"
    )


def stream_data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    work = ws.scratch_path(spark, "stream_data_freshness")
    return sp.stream_data_freshness(
        _line_stream(spark, data_dir), VersionedTable(spark, f"{work}/freshness"),
        f"{work}/checkpoint",
    )


def upsert_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges every landing day into an empty store, then merges the last day again to
    show that a repeated batch changes nothing."""
    store = ProfileStore(spark, ws.scratch_path(spark, "upsert_customer_profiles"))
    lines = _lines(spark, data_dir)
    sp.upsert_daily_batches(store, lines)
    last_day = lines.agg(F.max(F.to_date("ingested_at"))).scalar()
    sp.upsert_daily_batches(store, lines.where(F.to_date("ingested_at") == last_day))
    return store.profiles_now().select(*STREAM_PROFILE_COLUMNS)


# Streams over the purchase feed ------------------------------------------------------

def _ingested_feed(spark: SparkSession, data_dir: str) -> sf.FeedStore:
    work = ws.scratch_path(spark, "ingest_purchase_feed")
    stream = sf.read_feed_stream(spark, _stream_source(data_dir, "purchase_feed"))
    return sf.ingest_feed(stream, sf.FeedStore(spark, f"{work}/feed"), f"{work}/checkpoint")


def ingest_purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingested_feed(spark, data_dir).lines()


def stream_feed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.feed_profiles(_ingested_feed(spark, data_dir), AS_OF)


# Learned models ----------------------------------------------------------------------

def fit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return lr.fit_segments(valued(spark, data_dir))


def learn_segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return lr.learn_segment_rules(scored(spark, data_dir))


def model_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return lr.model_quality_scores(scored(spark, data_dir))


# Further customer-value views --------------------------------------------------------

def segment_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sn.segment_transition_matrix(_purchases(spark, data_dir), preset(spark, data_dir),
                                        MID_YEAR_CUT)


def clv_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.clv_by_cohort(valued(spark, data_dir))


def clv_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.clv_by_market(valued(spark, data_dir), _accounts(spark, data_dir),
                             _markets(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.customer_cohort_retention(_purchases(spark, data_dir))


def clv_percentile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.clv_percentile_bands(scored(spark, data_dir))


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return cd.repeat_purchase_interval(_purchases(spark, data_dir))


def repeat_interval_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return cd.repeat_interval_by_segment(repeat_purchase_interval(spark, data_dir),
                                         scored(spark, data_dir))


def clv_value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.clv_value_concentration(scored(spark, data_dir))


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return sn.segment_stability(
        _purchases(spark, data_dir), preset(spark, data_dir),
        datetime.date(2010, 12, 1), datetime.date(2011, 12, 1),
    )


# What happened after purchases -------------------------------------------------------

def customer_value_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.value_after_returns(valued(spark, data_dir), _lines(spark, data_dir))


def clv_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.clv_backtest(_purchases(spark, data_dir), preset(spark, data_dir), MID_YEAR_CUT)


def estimate_clv_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.estimate_clv_inputs(valued(spark, data_dir), _accounts(spark, data_dir), MID_YEAR_CUT)


def segment_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept reports after one run of the batch job per month in which lines landed."""
    work = ws.scratch_path(spark, "segment_report_history")
    lines, model = _lines(spark, data_dir), preset(spark, data_dir)
    for run_date in hi.months_after_landing(lines):
        hi.run_and_record(lines, f"{work}/output", f"{work}/report", f"{work}/history", run_date, model)
    return hi.report_history(spark, f"{work}/history")


# Forecasts ---------------------------------------------------------------------------

def predict_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.predict_returning(_purchases(spark, data_dir), datetime.datetime(2011, 10, 1), days=60)


def forecast_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.forecast_spend(_purchases(spark, data_dir), datetime.datetime(2011, 9, 1), days=90)


# Curated tables and breakdowns -------------------------------------------------------

def curate_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    work = ws.scratch_path(spark, "curated_lines")
    return cu.curate_purchase_lines(_lines(spark, data_dir), f"{work}/purchase_lines", f"{work}/invalid_lines")


def customer_value_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    figures = bd.customer_value_dashboard(
        _purchases(spark, data_dir), scored(spark, data_dir), _accounts(spark, data_dir)
    )
    return spark.read.parquet(sk.write_parquet(figures, ws.scratch_path(spark, "dashboard")))


def segment_product_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.segment_product_preferences(_lines(spark, data_dir), scored(spark, data_dir))


def customer_segment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline after one run at the end of each month from December 2010 to December 2011."""
    purchases, model = _purchases(spark, data_dir), preset(spark, data_dir)
    timeline = VersionedTable(spark, ws.scratch_path(spark, "segment_timeline"))
    for month in range(13):
        date = datetime.date(2011 + month // 12, month % 12 + 1, 1)
        earlier = purchases.where(F.col("InvoiceDate") < F.lit(date.isoformat()).cast("timestamp_ntz"))
        tl.extend_timeline(timeline, sg.assign_segments(va.value_customers(earlier), model), date)
    return timeline.current()
