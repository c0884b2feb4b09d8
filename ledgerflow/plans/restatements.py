"""A log of the published hourly figures that merged batches changed, with their values before and after.

The figures before a merge are staged with it, ahead of any change to the tables. Those after
it are read from Gold once it is refreshed. A merge that is repeated after a stop uses
the staged figures again and replaces its own part of the log, so each batch is logged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.timecols import utc_hour_start
from ledgerflow.plans.medallion import MedallionTables, read_gold_hourly
from ledgerflow.sources.tables import read_table, write_table

KEY = ["transaction_type", "hour_window"]
_BEFORE = "transaction_type string, hour_window timestamp, transactions_before long, amount_before double"
LOG = T.StructType([
    T.StructField("transaction_type", T.StringType()),
    T.StructField("hour_window", T.TimestampType()),
    T.StructField("transactions_before", T.LongType()),
    T.StructField("amount_before", T.DoubleType()),
    T.StructField("transactions_after", T.LongType()),
    T.StructField("amount_after", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def touched_hours(changes: DataFrame) -> DataFrame:
    """Types and hours that gain, lose or keep an altered Silver row by `changes`, the survivors before and after."""
    new = changes.select("transaction_type", utc_hour_start("timestamp").alias("hour_window"))
    old = changes.where("old_timestamp is not null").select("old_type", utc_hour_start("old_timestamp"))
    return new.union(old).distinct()


def _figures(spark: SparkSession, tables: MedallionTables, hours: DataFrame, when: str) -> DataFrame:
    """`hours` with their count and amount in Gold as published; zero where Gold has no row."""
    gold = read_gold_hourly(spark, tables)
    return hours.join(gold, KEY, "left").select(
        *hours.columns,
        F.coalesce("total_transactions", F.lit(0)).cast("long").alias(f"transactions_{when}"),
        F.coalesce("total_amount", F.lit(0.0)).alias(f"amount_{when}"),
    )


def stage_figures(spark: SparkSession, tables: MedallionTables, changes: DataFrame, staging: str) -> None:
    """Keep the figures that `changes` are about to alter."""
    write_table(_figures(spark, tables, touched_hours(changes), "before"), f"{staging}/figures")


def log_figures(spark: SparkSession, tables: MedallionTables, staging: str, source: str, batch_id: int) -> None:
    """Write the staged figures and the present ones as this batch's part of the log."""
    before = read_table(spark, f"{staging}/figures", _BEFORE)
    log = _figures(spark, tables, before, "after")
    write_table(log.coalesce(1), f"{tables.restatements}/source={source}/batch_id={batch_id}")


def read_restatements(spark: SparkSession, tables: MedallionTables) -> DataFrame:
    """The log of all merged batches; no rows if none changed anything."""
    return read_table(spark, tables.restatements, LOG, missing_ok=True)
