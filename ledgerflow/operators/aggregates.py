"""Gold aggregates: totals by type, hourly totals, row count and the latest-hours report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import exact_sum
from ledgerflow.functions.timecols import utc_date, utc_hour_start


def type_totals(df: DataFrame, by: Sequence[str] = ("transaction_type",)) -> DataFrame:
    """Per group: row count as total_transactions and amount sum as total_amount.

    Types compare as exact text, so unknown or oddly written types form groups
    of their own; withdrawals add to the total like deposits (gross volume).
    Partial and final hash aggregation keep a hot type to one row per task.
    """
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        exact_sum("amount").alias("total_amount"),
    )


def hourly_totals(
    df: DataFrame, by: Sequence[str] = ("transaction_type",), ts: str = "timestamp", duration: str = "1 hour"
) -> DataFrame:
    """Per group and tumbling window (start inclusive, end exclusive): count and amount sum.

    Windows are UTC clock hours by default; any other `duration` uses
    epoch-aligned tumbling windows. Windows without rows have no row; rows
    with a NULL time are not counted. Columns: *by, total_transactions,
    total_amount, hour_window (the window start).
    """
    start = utc_hour_start(ts) if duration == "1 hour" else F.window(ts, duration).start
    return (
        df.filter(F.col(ts).isNotNull())
        .groupBy(*by, start.alias("hour_window"))
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            exact_sum("amount").alias("total_amount"),
        )
        .select(*by, "total_transactions", "total_amount", "hour_window")
    )


def roll_up_hours(hourly: DataFrame, by: Sequence[str] = ("transaction_type",)) -> DataFrame:
    """Totals per group from hourly totals: a Gold totals table derived from the
    (small) hourly table instead of rescanning Silver."""
    return hourly.groupBy(*by).agg(
        F.sum("total_transactions").cast("long").alias("total_transactions"),
        exact_sum("total_amount").alias("total_amount"),
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row, one column `count`: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def latest_rows(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The `k` newest rows of an hourly table, newest hour first, ties broken by type.

    Sort and limit stay adjacent so Spark plans a top-k (TakeOrderedAndProject)
    that keeps only k rows per task.
    """
    return hourly.orderBy(F.col("hour_window").desc(), F.col("transaction_type").asc_nulls_last()).limit(k)


def account_daily_activity(silver: DataFrame) -> DataFrame:
    """Per account and UTC day of Silver rows: transactions, exact amount sum
    and number of distinct transaction types.

    Partial aggregation before the shuffle keeps a hot account, however large
    its share of rows, to one row per task and day in the exchange.
    """
    return silver.groupBy("account_id", utc_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        exact_sum("amount").alias("total_amount"),
        F.count_distinct("transaction_type").alias("distinct_types"),
    )
