"""Runnable jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables
(`bronze_transactions.parquet`, `bronze_arrivals.parquet`,
`bank_messages.parquet`) and returns a DataFrame. Jobs that maintain tables
write them into a fresh folder under the session's checkpoint directory and
return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import arrivals, cleaning, contracts, delivery, privacy, profiling, quality, rule_sets
from ledgerflow.operators.aggregates import account_daily_activity as daily_activity
from ledgerflow.operators.aggregates import hourly_totals, latest_rows, row_count
from ledgerflow.plans import backfill, incremental, landings, medallion, monitor, restatements
from ledgerflow.plans.medallion import MedallionTables
from ledgerflow.plans.scheduled_run import RunTables, ingest_and_refresh
from ledgerflow.sources.messages import decode_messages, encode_messages, split_decoded
from ledgerflow.sources.synthetic import generate_runs
from ledgerflow.sources.tables import (
    read_bronze,
    read_messages,
    read_table,
    run_folder,
    stream_path,
    table_path,
    workspace_root,
    write_table,
)
from ledgerflow.streaming import ingest, medallion_stream, rejects

log = logging.getLogger(__name__)

BRONZE = "bronze_transactions"
ARRIVALS = "bronze_arrivals"
MESSAGES = "bank_messages"
LANDINGS = "bronze_landings"

# Spark setting that holds the pseudonymisation secret.
SECRET_SETTING = "spark.ledgerflow.pseudonym.secret"
# Secret used when none is configured; it lets checks compare tokens but does
# not protect anything, so production runs must set SECRET_SETTING.
CHECK_SECRET = "test-secret-1"


def _prepare(spark: SparkSession) -> None:
    # All pipeline times are UTC; this only affects how timestamps are shown.
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def bronze(spark: SparkSession, data_dir: str, name: str = BRONZE) -> DataFrame:
    """A Bronze table of the folder, read with the declared Bronze schema."""
    _prepare(spark)
    return read_bronze(spark, table_path(data_dir, name))


def stored_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Bronze table with the columns and types its files have."""
    _prepare(spark)
    return read_table(spark, table_path(data_dir, BRONZE))


def landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive later Bronze batches, told apart by `landed_at`."""
    _prepare(spark)
    return read_table(spark, table_path(data_dir, LANDINGS), schemas.LANDINGS)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered-message log of the folder."""
    _prepare(spark)
    return read_messages(spark, table_path(data_dir, MESSAGES))


def _fresh_tables(spark: SparkSession, label: str) -> MedallionTables:
    return MedallionTables(run_folder(spark, label))


# ---------------------------------------------------------------- medallion


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of Silver, Gold totals and Gold hourly from all of Bronze; returns Gold totals."""
    tables = _fresh_tables(spark, "refresh")
    return medallion.refresh(spark, bronze(spark, data_dir), tables)


def scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land newly delivered messages in Bronze, then refresh Silver and Gold from old and new rows; returns Gold hourly."""
    tables = RunTables(run_folder(spark, "scheduled"))
    ingest_and_refresh(spark, stream_path(data_dir, MESSAGES), tables, earlier=bronze(spark, data_dir))
    return medallion.read_gold_hourly(spark, tables.medallion)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver from all of Bronze and return it as written."""
    tables = _fresh_tables(spark, "silver")
    medallion.write_silver(medallion.to_silver(bronze(spark, data_dir)), tables)
    return medallion.read_silver(spark, tables)


def gold_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Silver and Gold, return the Gold totals table (count and amount per type)."""
    return medallion_refresh(spark, data_dir)


def gold_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Silver and Gold, return the Gold hourly table (count and amount per type and hour)."""
    tables = _fresh_tables(spark, "hourly")
    medallion.refresh(spark, bronze(spark, data_dir), tables)
    return medallion.read_gold_hourly(spark, tables)


def latest_hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest rows of Gold hourly after a refresh."""
    return latest_rows(gold_hourly_totals(spark, data_dir), 10)


def silver_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, then count its rows as read back."""
    return row_count(silver_transactions(spark, data_dir))


def account_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and UTC day: Silver transactions, amount and distinct types."""
    return daily_activity(medallion.to_silver(bronze(spark, data_dir)))


# ---------------------------------------------------------------- single operators over Bronze


def scan_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole Bronze table, read with its declared schema."""
    return bronze(spark, data_dir)


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows whose amount is a finite number above zero, every other column untouched."""
    return cleaning.keep_positive(bronze(spark, data_dir))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole Bronze row per transaction id, before any validity filter: the
    smallest by (timestamp, amount, account_id, transaction_type, then the other
    columns), NULLs first."""
    return cleaning.deduplicate(bronze(spark, data_dir))


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows that satisfy the declared Bronze schema (all required columns present).

    The table is read as stored, so a column that is missing or has another type is an error that names it.
    """
    accepted, _ = contracts.enforce_schema(stored_bronze(spark, data_dir), schemas.DECLARED_BRONZE)
    return accepted.select(*schemas.BRONZE_COLUMNS)


def declared_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Silver and Gold, then hold all four tables to their declared columns, types and required values."""
    tables = _fresh_tables(spark, "schema-audit")
    medallion.refresh(spark, bronze(spark, data_dir), tables)
    written = {"silver": tables.silver, "gold_totals": tables.gold_totals, "gold_hourly": tables.gold_hourly}
    # A recursive read gives the columns of the files, without those that only name folders.
    stored = {name: read_table(spark, path, recursiveFileLookup="true") for name, path in written.items()}
    stored["bronze"] = stored_bronze(spark, data_dir)
    audits = [contracts.audit_columns(stored[name], declared, name) for name, declared in schemas.DECLARED_TABLES.items()]
    return functools.reduce(DataFrame.unionByName, audits)


def gold_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold hourly totals written as Spark SQL over the Silver of all Bronze."""
    return medallion.gold_sql(spark, medallion.to_silver(bronze(spark, data_dir)), "hourly")


# ---------------------------------------------------------------- quality gate


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine Bronze rows failing a quality rule, build Silver from the rest;
    return the quarantined rows with their failed rules."""
    tables = _fresh_tables(spark, "quarantine")
    passed, held = quality.quarantine(bronze(spark, data_dir))
    write_table(held, tables.quarantine)
    medallion.write_silver(medallion.to_silver(passed), tables)
    return read_table(spark, tables.quarantine)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts and shares per quality rule over all of Bronze."""
    return quality.quality_report(bronze(spark, data_dir))


def bronze_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route Bronze rows breaking the required-column rule apart from the others
    (one pass, written into accepted=true and accepted=false folders); return
    every row's id, message id, verdict and violations."""
    root = run_folder(spark, "schema-check")
    checked = contracts.check_required(bronze(spark, data_dir)).select(
        "transaction_id", "message_id", "violations", "accepted"
    )
    write_table(checked, f"{root}/checked", partition_by=("accepted",))
    stored = "transaction_id string, message_id long, violations array<string>, accepted boolean"
    return read_table(spark, f"{root}/checked", stored).select("transaction_id", "message_id", "accepted", "violations")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and shares per Bronze column."""
    return quality.column_null_profile(bronze(spark, data_dir))


def volume_null_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly Bronze volume and null rate against the trailing day, with drop and spike flags."""
    workspace_root(spark)
    return quality.volume_null_monitor(bronze(spark, data_dir))


def rule_set_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold Bronze to the rules of `quality_rules`: quarantine rows that fail a blocking one, build Silver
    from the others, and return each rule's result."""
    tables = _fresh_tables(spark, "rule-set")
    rules = rule_sets.read_rules(read_table(spark, table_path(data_dir, "quality_rules")))
    checked = rule_sets.check_rules(bronze(spark, data_dir), rules)
    write_table(checked.quarantined(), tables.quarantine)
    medallion.write_silver(medallion.to_silver(checked.passed()), tables)
    return checked.report()


def monitor_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the monitor current over successive Bronze batches; return the alerts each one raised or cleared."""
    tables = monitor.MonitorTables(run_folder(spark, "monitor"))
    monitor.start_monitor(spark, tables, bronze(spark, data_dir))
    monitor.monitor_landings(spark, landed_batches(spark, data_dir), tables)
    log = monitor.read_alerts(spark, tables)
    return log.select(F.timestamp_micros("batch").alias("landed_at"), "hour_start", "alert", "raised", "row_count", "null_rows")


# ---------------------------------------------------------------- privacy


def mask_accounts_redacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with the account id redacted to its shape."""
    rows = bronze(spark, data_dir).select("transaction_id", "message_id", "account_id")
    return privacy.mask_accounts(rows)


def pseudonymise_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with the account id replaced by its keyed pseudonym."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning("%s is not set; using the check secret, which protects nothing", SECRET_SETTING)
        secret = CHECK_SECRET
    rows = bronze(spark, data_dir).select("transaction_id", "message_id", "account_id")
    return privacy.pseudonymise_accounts(rows, secret)


def masked_bronze_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of Bronze for readers without clearance, with account ids redacted also inside message texts."""
    released = f"{run_folder(spark, 'release')}/bronze"
    write_table(privacy.release_masked(bronze(spark, data_dir)), released)
    return read_bronze(spark, released)


# ---------------------------------------------------------------- Bronze profiles


def duplicate_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeated transaction id: rows, deliveries, versions and whether valid versions conflict."""
    return profiling.duplicate_transactions(bronze(spark, data_dir))


def late_arrivals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour: rows, rows published over 15 minutes late, largest lag."""
    return profiling.late_arrivals_by_hour(bronze(spark, data_dir), 15)


def stream_vs_batch_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour, Silver ids that a 15-minute lateness bound would lose or keep in another version."""
    return profiling.late_copies_by_hour(bronze(spark, data_dir), 15)


def silver_reconciliation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: Bronze rows, invalid rows, valid ids and repeated valid rows."""
    return profiling.reconciliation_by_day(bronze(spark, data_dir))


def unknown_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction type values outside the four known ones, with row, valid-row and id counts."""
    return profiling.unknown_types(bronze(spark, data_dir))


def account_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account id values not in the producer's format, with row and id counts."""
    return profiling.malformed_accounts(bronze(spark, data_dir))


def amount_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of valid amounts per transaction type."""
    return profiling.amount_quantiles(bronze(spark, data_dir))


def publish_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p99 publish lag per event date."""
    return profiling.publish_lag_quantiles(bronze(spark, data_dir))


def hourly_distinct_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active accounts per transaction type and hour."""
    return profiling.hourly_distinct_accounts(bronze(spark, data_dir))


# ---------------------------------------------------------------- messages


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered message with its verdict, rejection reason and decoded fields."""
    return decode_messages(messages(spark, data_dir)).drop("payload")


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows exported as five-field JSON wire messages."""
    return encode_messages(bronze(spark, data_dir))


def message_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected deliveries and message ids per rejection reason."""
    return delivery.reject_summary(decode_messages(messages(spark, data_dir)))


def message_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids delivered more than once or sharing a payload with other message ids."""
    workspace_root(spark)
    return delivery.redeliveries(messages(spark, data_dir))


def extra_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload keys beyond the five-field schema, with row and message counts."""
    return delivery.extra_fields(decode_messages(messages(spark, data_dir)))


def messages_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built straight from delivered messages: decode, keep valid, one row per id."""
    return medallion.to_silver(_accepted_bronze(spark, data_dir))


def messages_to_gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly Gold computed straight from delivered messages."""
    return hourly_totals(messages_to_silver(spark, data_dir))


def _accepted_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = split_decoded(decode_messages(messages(spark, data_dir)))
    return accepted


# ---------------------------------------------------------------- incremental and backfill

# The range the backfill job rebuilds, inclusive, as UTC dates.
BACKFILL_START = dt.date(2024, 3, 10)
BACKFILL_END = dt.date(2024, 3, 12)


# Spark setting for the parts that each date of a clustered Silver is stored in. The default suits one machine.
BUCKETS_SETTING = "spark.ledgerflow.silver.buckets"
DEFAULT_BUCKETS = 8


def _refreshed_then_merged(spark: SparkSession, data_dir: str, silver_buckets: int = 0) -> MedallionTables:
    """Full refresh over bronze_transactions, then an incremental merge of the
    bronze_arrivals batch read as a file stream."""
    tables = MedallionTables(run_folder(spark, "incremental"), silver_buckets)
    medallion.refresh(spark, bronze(spark, data_dir), tables)
    incremental.refresh_incremental(
        spark,
        stream_path(data_dir, ARRIVALS),
        tables,
        checkpoint=f"{tables.root}/_checkpoints/arrivals",
    )
    return tables


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after merging the newly landed batch into a full refresh of the earlier Bronze."""
    return medallion.read_silver(spark, _refreshed_then_merged(spark, data_dir))


def clustered_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after the same merge, kept clustered by transaction id so that merges don't shuffle its ids."""
    buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    return medallion.read_silver(spark, _refreshed_then_merged(spark, data_dir, buckets))


def incremental_gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold hourly after the incremental merge."""
    return medallion.read_gold_hourly(spark, _refreshed_then_merged(spark, data_dir))


def incremental_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold totals after the incremental merge."""
    return medallion.read_gold_totals(spark, _refreshed_then_merged(spark, data_dir))


def silver_survivor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose Silver survivor the newly landed batch added or replaced, with old and new event times."""
    tables = _refreshed_then_merged(spark, data_dir)
    return incremental.read_changes(spark, tables).drop("source", "batch_id")


def gold_restatement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge successive Bronze batches into a refreshed Silver and Gold; return the published hourly figures
    that each batch changed, with their values before and after."""
    tables = _fresh_tables(spark, "restatements")
    medallion.refresh(spark, bronze(spark, data_dir), tables)
    landings.merge_landings(spark, landed_batches(spark, data_dir), tables)
    log = restatements.read_restatements(spark, tables)
    return log.withColumn("landed_at", F.timestamp_micros("batch_id")).select("landed_at", *log.columns[:-2])


def arrival_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction id of the new batch as new, redelivery or revision."""
    return arrivals.classify_arrivals(bronze(spark, data_dir), bronze(spark, data_dir, ARRIVALS))


def incremental_touched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event dates the new batch can change in Silver, with the number of ids on each."""
    return arrivals.touched_dates(bronze(spark, data_dir), bronze(spark, data_dir, ARRIVALS))


def _backfilled(spark: SparkSession, data_dir: str) -> MedallionTables:
    tables = _fresh_tables(spark, "backfill")
    source = bronze(spark, data_dir)
    medallion.refresh(spark, source, tables)
    backfill.backfill(spark, source, tables, BACKFILL_START, BACKFILL_END)
    return tables


def date_range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of 2024-03-10..2024-03-12 after rebuilding that range from Bronze."""
    tables = _backfilled(spark, data_dir)
    return (
        medallion.read_silver(spark, tables, with_partition=True)
        .where(F.col(medallion.PARTITION).between(F.lit(BACKFILL_START), F.lit(BACKFILL_END)))
        .drop(medallion.PARTITION)
    )


def backfill_gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold hourly rows of the backfilled range."""
    tables = _backfilled(spark, data_dir)
    return medallion.read_gold_hourly(spark, tables).where(backfill.in_range("hour_window", BACKFILL_START, BACKFILL_END))


# ---------------------------------------------------------------- streaming


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the message-to-Bronze ingest stream until caught up; return Bronze as landed."""
    root = run_folder(spark, "ingest")
    query = ingest.ingest_stream(
        ingest.message_stream(spark, stream_path(data_dir, MESSAGES)),
        bronze=f"{root}/bronze",
        rejects=f"{root}/rejects",
        checkpoint=f"{root}/_checkpoints/ingest",
    )
    query.awaitTermination()
    return ingest.read_landed_bronze(spark, f"{root}/bronze")


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reject counter stream until caught up; return counts per publish hour and reason."""
    root = run_folder(spark, "reject-counts")
    table = f"{root}/reject_counts"
    query = rejects.reject_counts_stream(
        ingest.message_stream(spark, stream_path(data_dir, MESSAGES)), table, f"{root}/_checkpoints/rejects"
    )
    query.awaitTermination()
    return read_table(spark, table, "publish_hour timestamp, reason string, deliveries long")


def _stream_tables(spark: SparkSession, label: str) -> medallion_stream.StreamTables:
    return medallion_stream.StreamTables(run_folder(spark, label))


def _run_stream_silver(spark: SparkSession, data_dir: str, tables) -> None:
    source = medallion_stream.bronze_stream(spark, stream_path(data_dir, BRONZE))
    medallion_stream.run_until_caught_up(medallion_stream.start_silver(source, tables))


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming Silver over Bronze until caught up; return the Silver it wrote."""
    tables = _stream_tables(spark, "stream-silver")
    _run_stream_silver(spark, data_dir, tables)
    return read_table(spark, tables.silver, schemas.SILVER)


def stream_gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming Silver, then streaming hourly Gold; return the closed hours emitted."""
    tables = _stream_tables(spark, "stream-hourly")
    _run_stream_silver(spark, data_dir, tables)
    medallion_stream.run_until_caught_up(medallion_stream.start_gold_hourly(spark, tables))
    return read_table(spark, tables.gold_hourly, schemas.GOLD_HOURLY)


def stream_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming Silver, then streaming totals per type; return the running totals."""
    tables = _stream_tables(spark, "stream-totals")
    _run_stream_silver(spark, data_dir, tables)
    medallion_stream.run_until_caught_up(medallion_stream.start_gold_totals(spark, tables))
    return read_table(spark, tables.gold_totals, schemas.GOLD_TOTALS)


def stream_messages_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The always-on job: messages -> streaming Silver -> both streaming Gold tables; returns Gold totals."""
    tables = _stream_tables(spark, "stream-messages")
    decoded = decode_messages(ingest.message_stream(spark, stream_path(data_dir, MESSAGES)))
    accepted, _ = split_decoded(decoded)
    medallion_stream.run_until_caught_up(medallion_stream.start_silver(accepted, tables))
    medallion_stream.run_until_caught_up(
        medallion_stream.start_gold_hourly(spark, tables),
        medallion_stream.start_gold_totals(spark, tables),
    )
    return read_table(spark, tables.gold_totals, schemas.GOLD_TOTALS)


# ---------------------------------------------------------------- load tests


def synthetic_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions that the load-test runs of `load_runs` ask for, repeatable from their seeds."""
    _prepare(spark)
    return generate_runs(read_table(spark, table_path(data_dir, "load_runs")))
