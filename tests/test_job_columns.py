"""Every job returns its documented columns and types."""

import os

import pytest

from ledgerflow import jobs
from tests.conftest import data_root

SILVER = "transaction_id string, account_id string, amount double, transaction_type string, timestamp timestamp"
GOLD_TOTALS = "transaction_type string, total_transactions bigint, total_amount double"
GOLD_HOURLY = "transaction_type string, total_transactions bigint, total_amount double, hour_window timestamp"
BRONZE = SILVER + ", data string, message_id bigint, publish_time timestamp"

COLUMNS = {
    "medallion_refresh": GOLD_TOTALS,
    "silver_transactions": SILVER,
    "gold_type_totals": GOLD_TOTALS,
    "gold_hourly_totals": GOLD_HOURLY,
    "latest_hourly_rows": GOLD_HOURLY,
    "scheduled_run": GOLD_HOURLY,
    "silver_row_count": "count bigint",
    "account_daily_activity": "account_id string, event_date date, transactions bigint, total_amount double, distinct_types bigint",
    "scan_bronze": BRONZE,
    "keep_positive": BRONZE,
    "deduplicate": BRONZE,
    "enforce_schema": BRONZE,
    "gold_sql": GOLD_HOURLY,
    "quality_quarantine": BRONZE + ", failed_rules array<string>",
    "quality_report": "rule string, checked_rows bigint, failed_rows bigint, failed_share double",
    "bronze_schema_check": "transaction_id string, message_id bigint, accepted boolean, violations array<string>",
    "column_null_profile": "column_name string, null_rows bigint, null_share double",
    "volume_null_monitor": "hour_start timestamp, row_count bigint, null_rows bigint, null_rate double, "
    "baseline_count double, baseline_null_rate double, volume_drop boolean, null_spike boolean",
    "mask_accounts_redacted": "transaction_id string, message_id bigint, account_masked string",
    "pseudonymise_accounts": "transaction_id string, message_id bigint, account_token string",
    "duplicate_transactions_report": "transaction_id string, rows bigint, deliveries bigint, versions bigint, "
    "valid_versions bigint, conflicting boolean",
    "late_arrivals_by_hour": "hour_start timestamp, rows bigint, late_rows bigint, max_lag_seconds double",
    "silver_reconciliation_by_day": "event_date date, bronze_rows bigint, invalid_rows bigint, valid_ids bigint, repeat_rows bigint",
    "unknown_type_report": "transaction_type string, rows bigint, valid_rows bigint, ids bigint",
    "account_format_report": "account_id string, rows bigint, ids bigint",
    "amount_quantiles_by_type": "transaction_type string, n bigint, p50 double, p90 double, p99 double",
    "publish_lag_quantiles_approx": "event_date date, n bigint, p50_lag_seconds double, p99_lag_seconds double",
    "hourly_distinct_accounts_approx": "transaction_type string, hour_window timestamp, accounts_estimate bigint",
    "message_decode": "message_id bigint, publish_time timestamp, delivery_attempt int, status string, reason string, " + SILVER,
    "message_encode": "message_id bigint, value string",
    "message_reject_summary": "reason string, deliveries bigint, messages bigint",
    "message_redelivery_report": "message_id bigint, deliveries bigint, max_attempt int, other_ids bigint",
    "extra_field_report": "field_name string, rows bigint, messages bigint",
    "messages_to_silver": SILVER,
    "messages_to_gold_hourly": GOLD_HOURLY,
    "incremental_refresh": SILVER,
    "clustered_incremental_refresh": SILVER,
    "incremental_gold_hourly": GOLD_HOURLY,
    "incremental_gold_totals": GOLD_TOTALS,
    "incremental_touched_dates": "event_date date, ids bigint",
    "silver_survivor_changes": "transaction_id string, change string, old_timestamp timestamp, new_timestamp timestamp",
    "arrival_classification": "transaction_id string, class string, arrival_rows bigint",
    "date_range_backfill": SILVER,
    "backfill_gold_hourly": GOLD_HOURLY,
    "bronze_ingest_stream": BRONZE,
    "declared_schema_audit": "table_name string, column_name string, declared_type string, stored_type string, "
    "null_rows bigint, finding string",
    "gold_restatement_log": "landed_at timestamp, transaction_type string, hour_window timestamp, transactions_before bigint, "
    "amount_before double, transactions_after bigint, amount_after double",
    "masked_bronze_release": BRONZE,
    "monitor_alert_log": "landed_at timestamp, hour_start timestamp, alert string, raised boolean, row_count bigint, null_rows bigint",
    "rule_set_gate": "rule_id bigint, status string, failed_rows bigint, failed_ids bigint",
    "stream_vs_batch_silver": "hour_start timestamp, silver_ids bigint, missing_ids bigint, changed_ids bigint",
    "synthetic_transactions": "run_id bigint, seq bigint, transaction_id string, account_id string, amount double, "
    "transaction_type string, timestamp timestamp, data string",
    "stream_reject_counts": "publish_hour timestamp, reason string, deliveries bigint",
    "stream_silver": SILVER,
    "stream_gold_hourly": GOLD_HOURLY,
    "stream_gold_totals": GOLD_TOTALS,
    "stream_messages_to_gold": GOLD_TOTALS,
}


def _columns(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_job_columns(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    assert _columns(df) == COLUMNS[name]


def test_every_job_is_listed():
    from ledgerflow.__main__ import available_jobs

    assert set(COLUMNS) == set(available_jobs())
