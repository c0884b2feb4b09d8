"""Reports that size Bronze's dirt: duplicates, lateness, odd values, distributions.

All are single or chained grouped aggregations. Where rows must be counted
once per message or per version, exact copies are folded by a partial
aggregate before any shuffle, so a group of copies holding a large share of
the table still leaves one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.predicates import is_valid_transaction
from ledgerflow.functions.timecols import (
    MICROS_PER_SECOND,
    lag_seconds,
    utc_date,
    utc_hour_start,
)
from ledgerflow.operators.cleaning import SURVIVOR_ORDER, keep_valid
from ledgerflow.schemas import KNOWN_TRANSACTION_TYPES

# The producer's account id format: "ACC-" and an integer 1000-9999 in four digits.
ACCOUNT_ID_PATTERN = r"^ACC-[1-9][0-9]{3}\z"

VERSION_COLUMNS = ("account_id", "amount", "transaction_type", "timestamp")


def duplicate_transactions(bronze: DataFrame) -> DataFrame:
    """Per transaction_id with more than one row: rows, deliveries (distinct
    message ids), versions (distinct account/amount/type/time, NULL = NULL and
    NaN = NaN), valid_versions, and conflicting (more than one valid version).

    Copies of one message are identical, so each message id belongs to one
    version; deliveries are counted per version and summed.
    """
    per_version = (
        bronze.select("transaction_id", "message_id", *VERSION_COLUMNS, is_valid_transaction().alias("valid"))
        .groupBy("transaction_id", *VERSION_COLUMNS, "valid")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("message_id").alias("deliveries"))
    )
    return (
        per_version.groupBy("transaction_id")
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            F.sum("deliveries").cast("long").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
            F.count_if("valid").alias("valid_versions"),
        )
        .filter(F.col("rows") > 1)
        .withColumn("conflicting", F.col("valid_versions") > 1)
    )


def late_arrivals_by_hour(bronze: DataFrame, bound_minutes: int = 15) -> DataFrame:
    """Per UTC event hour: rows, rows published more than `bound_minutes` after
    their event time, and the largest publish lag in seconds."""
    lag_us = F.unix_micros("publish_time") - F.unix_micros("timestamp")
    return (
        bronze.filter(F.col("timestamp").isNotNull())
        .groupBy(utc_hour_start("timestamp").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag_us > F.lit(bound_minutes * 60 * MICROS_PER_SECOND)).alias("late_rows"),
            (F.max(lag_us) / F.lit(float(MICROS_PER_SECOND))).alias("max_lag_seconds"),
        )
    )


def reconciliation_by_day(bronze: DataFrame) -> DataFrame:
    """Per UTC event date (NULL for rows without a time): rows landed, invalid
    rows, distinct ids with a valid row, and valid rows beyond one per id."""
    valid = is_valid_transaction()
    return (
        bronze.groupBy(utc_date("timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count_if(~valid).alias("invalid_rows"),
            F.count_distinct(F.when(valid, F.col("transaction_id"))).alias("valid_ids"),
        )
        .withColumn("repeat_rows", F.col("bronze_rows") - F.col("invalid_rows") - F.col("valid_ids"))
    )


def unknown_types(bronze: DataFrame, known=KNOWN_TRANSACTION_TYPES) -> DataFrame:
    """Per transaction_type outside `known` (exact text; NULL is one group):
    rows, valid rows and distinct ids."""
    t = F.col("transaction_type")
    return (
        bronze.filter(t.isNull() | ~t.isin(*known))
        .groupBy("transaction_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_valid_transaction()).alias("valid_rows"),
            F.count_distinct("transaction_id").alias("ids"),
        )
    )


def malformed_accounts(bronze: DataFrame, pattern: str = ACCOUNT_ID_PATTERN) -> DataFrame:
    """Per account_id value not in the producer's format (NULL is one group): rows and distinct ids."""
    a = F.col("account_id")
    return (
        bronze.filter(a.isNull() | ~a.rlike(pattern))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("transaction_id").alias("ids"))
    )


def amount_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per transaction_type, over valid rows counted once per message id: n and
    approximate p50, p90, p99 of amount (rank error at most n / accuracy)."""
    once = bronze.filter(is_valid_transaction()).select("message_id", "transaction_type", "amount").distinct()
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        once.groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("transaction_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def publish_lag_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC event date, over rows with a time counted once per message id: n
    and approximate median and 99th percentile of publish lag in seconds."""
    once = (
        bronze.filter(F.col("timestamp").isNotNull())
        .select("message_id", "timestamp", "publish_time")
        .distinct()
        .select(utc_date("timestamp").alias("event_date"), lag_seconds("publish_time", "timestamp").alias("lag"))
    )
    q = F.percentile_approx("lag", [0.5, 0.99], accuracy)
    return (
        once.groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("event_date", "n", F.col("q")[0].alias("p50_lag_seconds"), F.col("q")[1].alias("p99_lag_seconds"))
    )


def hourly_distinct_accounts(bronze: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per transaction_type and UTC hour of valid rows: HyperLogLog++ estimate of
    distinct account ids (relative standard deviation `rsd`)."""
    return (
        bronze.filter(is_valid_transaction())
        .groupBy("transaction_type", utc_hour_start("timestamp").alias("hour_window"))
        .agg(F.approx_count_distinct("account_id", rsd).alias("accounts_estimate"))
    )



def late_copies_by_hour(bronze: DataFrame, minutes: int = 15) -> DataFrame:
    """What a streaming lateness bound costs: per UTC hour, Silver ids whose streaming copy is missing or another version.

    An id's batch copy is its smallest valid row in survivor order. Its streaming copy is the first
    published of its valid rows that came at most `minutes` after their event time; ties go to the smallest
    message id. Both are found in one grouping, which folds an id's copies before the shuffle.
    Columns: hour_start (of the batch copy), silver_ids, missing_ids, changed_ids.
    """
    version = F.struct(*SURVIVOR_ORDER)
    in_time = lag_seconds("publish_time", "timestamp") <= 60 * minutes
    first = F.struct("publish_time", "message_id", version.alias("version"))
    per_id = (
        keep_valid(bronze.select("transaction_id", "message_id", "publish_time", *SURVIVOR_ORDER))
        .groupBy("transaction_id")
        .agg(F.min(version).alias("batch"), F.min(F.when(in_time, first)).alias("stream"))
    )
    return per_id.groupBy(utc_hour_start("batch.timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("silver_ids"),
        F.count_if(F.col("stream").isNull()).alias("missing_ids"),
        F.count_if(F.col("stream.version") != F.col("batch")).alias("changed_ids"),
    )
