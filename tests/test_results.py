"""Check each job that has a reference SQL query against it, on both the sample and edge-case datasets."""

import pytest

from tests.comparison import assert_matches_sql
from tillhouse.plans import (
    activity,
    archive,
    audits,
    customers,
    erasure,
    errors,
    history,
    layers,
    message_quality,
    publishing,
    purchases,
    serving,
)
from tillhouse.plans import corrections as correction_plan
from tillhouse.plans import gold as gold_plan
from tillhouse.plans import silver as silver_plan
from tillhouse.streaming import (
    bronze,
    corrections,
    final_windows,
    gold,
    ingest,
    monitors,
    pipeline,
    repair,
    silver,
)
from tillhouse.streaming import customers as customer_streams
from tillhouse.streaming import purchases as purchase_streams

EXPECTED = {
    pipeline.lakehouse_end_to_end: pipeline.BUS_ROLLUP_SQL,
    pipeline.stream_restart_recovery: pipeline.STORED_COUNTS_SQL,
    ingest.stream_decode_events: ingest.DECODED_EVENTS_SQL,
    ingest.stream_landing_files: ingest.LANDED_EVENTS_SQL,
    ingest.ingest_quarantine: ingest.QUARANTINE_SQL,
    ingest.stream_dedup_messages: ingest.UNIQUE_MESSAGES_SQL,
    ingest.stream_live_preview: ingest.LIVE_PREVIEW_SQL,
    bronze.stream_bronze_transactions: bronze.LANDED_TRANSACTIONS_SQL,
    bronze.stream_bronze_logs: bronze.LANDED_LOGS_SQL,
    bronze.stream_bronze_posts: bronze.LANDED_POSTS_SQL,
    silver.stream_silver_transactions: silver_plan.SILVER_TRANSACTIONS_SQL,
    silver.stream_silver_logs: silver_plan.SILVER_LOGS_SQL,
    silver.stream_silver_posts: silver_plan.SILVER_POSTS_SQL,
    silver.stream_silver_next_week: silver.SILVER_WITH_NEXT_WEEK_SQL,
    gold.stream_gold_enriched: gold_plan.GOLD_SQL,
    gold.stream_gold_conformed: gold.CONFORMED_SQL,
    final_windows.stream_gold_bounded_lateness: final_windows.FINAL_WINDOWS_SQL,
    final_windows.stream_gold_left_out: final_windows.STATUS_COUNTS_SQL,
    corrections.stream_merge_transactions: correction_plan.MERGED_TRANSACTIONS_SQL,
    correction_plan.merge_create_if_absent: correction_plan.LATEST_CHANGES_SQL,
    customer_streams.stream_history_plus_live_totals: customer_streams.CUSTOMER_TOTALS_SQL,
    customer_streams.stream_customer_sessions: customer_streams.SESSIONS_SQL,
    customer_streams.stream_unusual_amounts: customer_streams.SCORED_PURCHASES_SQL,
    purchase_streams.stream_sliding_revenue: purchase_streams.SLIDING_REVENUE_SQL,
    purchase_streams.stream_unlogged_transactions: purchase_streams.UNLOGGED_SQL,
    monitors.stream_error_rate_alerts: errors.ERROR_RATES_SQL,
    monitors.bus_partition_progress: monitors.PARTITION_PROGRESS_SQL,
    serving.serve_customer_rollup: serving.CUSTOMER_ROLLUP_SQL,
    serving.serve_gold_customer: serving.GOLD_CUSTOMER_SQL,
    serving.serve_gold_table: gold_plan.GOLD_SQL,
    serving.serve_silver_transactions: silver_plan.SILVER_TRANSACTIONS_SQL,
    serving.serve_transactions_date_range: serving.TRANSACTIONS_DATE_RANGE_SQL,
    serving.serve_bronze_posts: serving.BRONZE_POSTS_SQL,
    publishing.merge_event_records: publishing.WIDE_EVENTS_SQL,
    publishing.derive_event_fields: publishing.DERIVED_FIELDS_SQL,
    history.silver_backfill_overwrite: history.BACKFILLED_LOGS_SQL,
    history.silver_change_feed: history.POST_VERSIONS_SQL,
    history.silver_snapshot_as_of: history.TRANSACTIONS_AS_OF_SQL,
    correction_plan.silver_restate_after_updates: correction_plan.RESTATED_WINDOWS_SQL,
    message_quality.ingest_field_quality: message_quality.FIELD_QUALITY_SQL,
    message_quality.ingest_schema_drift: message_quality.SCHEMA_DRIFT_SQL,
    message_quality.event_rule_violations: message_quality.RULE_VIOLATIONS_SQL,
    correction_plan.merge_batch_audit: correction_plan.BATCH_AUDIT_SQL,
    audits.transaction_id_collisions: audits.ID_COLLISIONS_SQL,
    audits.redelivered_revenue: audits.REDELIVERIES_SQL,
    audits.layer_reconciliation: audits.RECONCILIATION_SQL,
    audits.gold_fanout_audit: audits.FANOUT_SQL,
    audits.late_arrival_profile: audits.LATENESS_SQL,
    activity.gold_all_activity: activity.ALL_ACTIVITY_SQL,
    customers.customer_current_profile: customers.PROFILES_SQL,
    customers.customer_email_history: customers.EMAIL_HISTORY_SQL,
    customers.customer_identity_clusters: customers.IDENTITY_CLUSTERS_SQL,
    customers.customer_rfm_scores: customers.RFM_SCORES_SQL,
    customers.weekly_cohort_retention: customers.COHORT_RETENTION_SQL,
    purchases.revenue_by_date_and_type: purchases.REVENUE_SQL,
    purchases.top_customers_per_day: purchases.TOP_SPENDERS_SQL,
    purchases.transaction_log_outcomes: purchases.LOG_OUTCOMES_SQL,
    purchases.post_purchase_attribution: purchases.POST_ATTRIBUTION_SQL,
    errors.error_incidents: errors.INCIDENTS_SQL,
    errors.log_message_patterns: errors.MESSAGE_PATTERNS_SQL,
    corrections.lakehouse_apply_corrections: corrections.CORRECTED_GOLD_SQL,
    erasure.lakehouse_erase_customers: erasure.ERASED_ROW_COUNTS_SQL,
    repair.quarantine_repair_replay: repair.REPAIRED_MESSAGES_SQL,
    history.silver_stale_days: history.STALE_DAYS_SQL,
    message_quality.bus_delivery_lag: message_quality.DELIVERY_LAG_SQL,
    layers.catalog_column_profile: layers.COLUMN_PROFILES_SQL,
    archive.bronze_archive_old_dates: archive.ARCHIVE_SUMMARY_SQL,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), EXPECTED[job], data_dir)
