"""Every job with a DuckDB statement returns the same rows as DuckDB over the same tables."""

import os

import pytest

from compare import diff_rows, duck
from custvalue import jobs
from custvalue import jobs_sql as sql

CASES = {
    "scan_purchase_lines": (jobs.scan_purchase_lines, sql.SCAN_PURCHASE_LINES_SQL),
    "input_schema_check": (jobs.input_schema_check, sql.INPUT_SCHEMA_CHECK_SQL),
    "valid_purchase_lines": (jobs.valid_purchase_lines, sql.VALID_PURCHASE_LINES_SQL),
    "invalid_line_breakdown": (jobs.invalid_line_breakdown, sql.INVALID_LINE_BREAKDOWN_SQL),
    "line_revenue": (jobs.line_revenue, sql.LINE_REVENUE_SQL),
    "duplicate_line_audit": (jobs.duplicate_line_audit, sql.DUPLICATE_LINE_AUDIT_SQL),
    "anonymous_revenue_share": (jobs.anonymous_revenue_share, sql.ANONYMOUS_REVENUE_SHARE_SQL),
    "table_shape": (jobs.table_shape, sql.TABLE_SHAPE_SQL),
    "table_summary": (jobs.table_summary, sql.TABLE_SUMMARY_SQL),
    "customer_profile": (jobs.customer_profile, sql.CUSTOMER_PROFILE_SQL),
    "purchase_frequency": (jobs.purchase_frequency, sql.PURCHASE_FREQUENCY_SQL),
    "customer_monetary_value": (jobs.customer_monetary_value, sql.CUSTOMER_MONETARY_VALUE_SQL),
    "customer_avg_revenue": (jobs.customer_avg_revenue, sql.CUSTOMER_AVG_REVENUE_SQL),
    "customer_purchase_span": (jobs.customer_purchase_span, sql.CUSTOMER_PURCHASE_SPAN_SQL),
    "customer_item_stats": (jobs.customer_item_stats, sql.CUSTOMER_ITEM_STATS_SQL),
    "recency_now": (jobs.recency_now, sql.RECENCY_NOW_SQL),
    "anchor_date": (jobs.anchor_date, sql.ANCHOR_DATE_SQL),
    "data_freshness": (jobs.data_freshness, sql.DATA_FRESHNESS_SQL),
    "recency_at_anchor": (jobs.recency_at_anchor, sql.RECENCY_AT_ANCHOR_SQL),
    "valid_customers": (jobs.valid_customers, sql.VALID_CUSTOMERS_SQL),
    "customer_clv": (jobs.customer_clv, sql.CUSTOMER_CLV_SQL),
    "top_spending_customers": (jobs.top_spending_customers, sql.TOP_SPENDING_CUSTOMERS_SQL),
    "clv_discount_sweep": (jobs.clv_discount_sweep, sql.CLV_DISCOUNT_SWEEP_SQL),
    "simple_clv": (jobs.simple_clv, sql.SIMPLE_CLV_SQL),
    "retention_clv": (jobs.retention_clv, sql.RETENTION_CLV_SQL),
    "clv_by_acquisition_channel": (jobs.clv_by_acquisition_channel,
                                   sql.CLV_BY_ACQUISITION_CHANNEL_SQL),
    "lines_without_account": (jobs.lines_without_account, sql.LINES_WITHOUT_ACCOUNT_SQL),
    "customers_without_lines": (jobs.customers_without_lines, sql.CUSTOMERS_WITHOUT_LINES_SQL),
    "segment_rule_features": (jobs.segment_rule_features, sql.SEGMENT_RULE_FEATURES_SQL),
    "assign_segments": (jobs.assign_segments, sql.ASSIGN_SEGMENTS_SQL),
    "assign_segments_by_model": (jobs.assign_segments_by_model, sql.ASSIGN_SEGMENTS_BY_MODEL_SQL),
    "segment_rule_trace": (jobs.segment_rule_trace, sql.SEGMENT_RULE_TRACE_SQL),
    "segment_rules_validation": (jobs.segment_rules_validation, sql.SEGMENT_RULES_VALIDATION_SQL),
    "segment_stats": (jobs.segment_stats, sql.SEGMENT_STATS_SQL),
    "segment_counts": (jobs.segment_counts, sql.SEGMENT_COUNTS_SQL),
    "segment_report": (jobs.segment_report, sql.SEGMENT_REPORT_SQL),
    "segment_report_by_country": (jobs.segment_report_by_country,
                                  sql.SEGMENT_REPORT_BY_COUNTRY_SQL),
    "rfm_tiers": (jobs.rfm_tiers, sql.RFM_TIERS_SQL),
    "rfm_by_segment": (jobs.rfm_by_segment, sql.RFM_BY_SEGMENT_SQL),
    "clv_function": (jobs.clv_function, sql.CLV_FUNCTION_SQL),
    "segment_migration": (jobs.segment_migration, sql.SEGMENT_MIGRATION_SQL),
    "segment_share_by_month_end": (jobs.segment_share_by_month_end,
                                   sql.SEGMENT_SHARE_BY_MONTH_END_SQL),
    "customer_value_batch_job": (jobs.customer_value_batch_job, sql.ASSIGN_SEGMENTS_SQL),
    "segment_report_job": (jobs.segment_report_job, sql.SEGMENT_REPORT_SQL),
    "publish_scored_table": (jobs.publish_scored_table, sql.ASSIGN_SEGMENTS_SQL),
    "audit_published_table": (jobs.audit_published_table, sql.AUDIT_PUBLISHED_TABLE_SQL),
    "publish_partitioned_by_segment": (jobs.publish_partitioned_by_segment,
                                       sql.ASSIGN_SEGMENTS_SQL),
    "score_with_model_file": (jobs.score_with_model_file, sql.ASSIGN_SEGMENTS_SQL),
    "quarantine_feed_messages": (jobs.quarantine_feed_messages, sql.QUARANTINE_FEED_MESSAGES_SQL),
    "feed_redelivery_audit": (jobs.feed_redelivery_audit, sql.FEED_REDELIVERY_AUDIT_SQL),
    "feed_late_arrivals": (jobs.feed_late_arrivals, sql.FEED_LATE_ARRIVALS_SQL),
    "customer_value_all_channels": (jobs.customer_value_all_channels,
                                    sql.CUSTOMER_VALUE_ALL_CHANNELS_SQL),
    "stream_customer_profiles": (jobs.stream_customer_profiles, sql.STREAM_CUSTOMER_PROFILES_SQL),
    "stream_snapshot_scoring": (jobs.stream_snapshot_scoring, sql.ASSIGN_SEGMENTS_SQL),
    "stream_valid_line_counts": (jobs.stream_valid_line_counts, sql.STREAM_VALID_LINE_COUNTS_SQL),
    "stream_data_freshness": (jobs.stream_data_freshness, sql.STREAM_DATA_FRESHNESS_SQL),
    "upsert_customer_profiles": (jobs.upsert_customer_profiles, sql.STREAM_CUSTOMER_PROFILES_SQL),
    "ingest_purchase_feed": (jobs.ingest_purchase_feed, sql.INGEST_PURCHASE_FEED_SQL),
    "stream_feed_profiles": (jobs.stream_feed_profiles, sql.STREAM_FEED_PROFILES_SQL),
    "segment_transition_matrix": (jobs.segment_transition_matrix,
                                  sql.SEGMENT_TRANSITION_MATRIX_SQL),
    "clv_by_cohort": (jobs.clv_by_cohort, sql.CLV_BY_COHORT_SQL),
    "clv_by_market": (jobs.clv_by_market, sql.CLV_BY_MARKET_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention,
                                  sql.CUSTOMER_COHORT_RETENTION_SQL),
    "clv_percentile_bands": (jobs.clv_percentile_bands, sql.CLV_PERCENTILE_BANDS_SQL),
    "customer_value_after_returns": (jobs.customer_value_after_returns,
                                     sql.CUSTOMER_VALUE_AFTER_RETURNS_SQL),
    "clv_backtest": (jobs.clv_backtest, sql.CLV_BACKTEST_SQL),
    "estimate_clv_inputs": (jobs.estimate_clv_inputs, sql.ESTIMATE_CLV_INPUTS_SQL),
    "segment_report_history": (jobs.segment_report_history, sql.SEGMENT_REPORT_HISTORY_SQL),
    "curate_purchase_lines": (jobs.curate_purchase_lines, sql.CURATE_PURCHASE_LINES_SQL),
    "customer_value_dashboard": (jobs.customer_value_dashboard, sql.CUSTOMER_VALUE_DASHBOARD_SQL),
    "segment_product_preferences": (jobs.segment_product_preferences, sql.SEGMENT_PRODUCT_PREFERENCES_SQL),
    "customer_segment_timeline": (jobs.customer_segment_timeline, sql.CUSTOMER_SEGMENT_TIMELINE_SQL),
    "clv_value_concentration": (jobs.clv_value_concentration, sql.CLV_VALUE_CONCENTRATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, statement = CASES[name]
    got = job(spark, data_dir).collect()
    expected = duck(data_dir).execute(statement).fetchall()
    assert not diff_rows(got, expected), "\n".join(diff_rows(got, expected))
