"""The volume and null monitor kept current: hourly counts as a table, and a log of alerts raised and cleared.

Every batch of Bronze rows adds its own hourly counts to those of the batch before and
writes the monitor's hours anew, under its own number. Earlier Bronze rows are never read again, and a
repeated batch starts from the same earlier hours and replaces what it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.quality import hourly_counts, monitor_hours
from ledgerflow.plans.landings import each_new_batch
from ledgerflow.sources.tables import read_table, write_table

ALERTS = ("volume_drop", "null_spike")
HOURS = "hour_start timestamp, row_count long, null_rows long, volume_drop boolean, null_spike boolean, as_of long"
LOG = "hour_start timestamp, alert string, raised boolean, row_count long, null_rows long, batch long"
#: Null rates this close to the limit are no spike, so rounding decides nothing.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class MonitorTables:
    """Locations of the monitor's tables under one root folder."""

    root: str

    @property
    def hours(self) -> str:
        return f"{self.root}/monitor_hours"

    @property
    def alerts(self) -> str:
        return f"{self.root}/monitor_alerts"

    @property
    def progress(self) -> str:
        return f"{self.root}/monitored_landings"


def read_hours(spark: SparkSession, tables: MonitorTables, before: int | None = None) -> DataFrame:
    """The monitor's hours after the latest batch, or after the last one numbered below `before`."""
    hours = read_table(spark, tables.hours, HOURS, missing_ok=True)
    if before is not None:
        hours = hours.where(F.col("as_of") < before)
    latest = hours.agg(F.max("as_of")).first()[0]
    return hours.where(F.col("as_of") == F.lit(latest)).drop("as_of")


def add_batch(spark: SparkSession, tables: MonitorTables, batch: DataFrame, number: int) -> None:
    """Count a batch of Bronze rows, bring the flags up to date and log those that changed."""
    earlier = read_hours(spark, tables, before=number)
    counts = earlier.select("hour_start", "row_count", "null_rows").unionByName(hourly_counts(batch))
    summed = counts.groupBy("hour_start").agg(F.sum("row_count").alias("row_count"), F.sum("null_rows").alias("null_rows"))
    hours = monitor_hours(summed.checkpoint(), tolerance=TOLERANCE).select("hour_start", "row_count", "null_rows", *ALERTS)
    write_table(hours.coalesce(1), f"{tables.hours}/as_of={number}")

    before = earlier.select("hour_start", *[F.col(a).alias(f"old_{a}") for a in ALERTS])
    flags = F.array(
        *[F.struct(F.lit(a).alias("alert"), F.col(a).alias("raised"), F.coalesce(f"old_{a}", F.lit(False)).alias("old")) for a in ALERTS]
    )
    # Hours are never taken away, so every earlier hour is among the present ones.
    changed = (
        read_hours(spark, tables, before=number + 1)
        .join(before, "hour_start", "left")
        .select("hour_start", "row_count", "null_rows", F.inline(flags))
        .where("raised != old")
    )
    write_table(changed.drop("old").coalesce(1), f"{tables.alerts}/batch={number}")


def start_monitor(spark: SparkSession, tables: MonitorTables, bronze: DataFrame) -> None:
    """Begin with the hours of `bronze`. Alerts that stand at the start aren't logged."""
    hours = monitor_hours(hourly_counts(bronze).checkpoint(), tolerance=TOLERANCE)
    write_table(hours.select("hour_start", "row_count", "null_rows", *ALERTS).coalesce(1), f"{tables.hours}/as_of=0")


def monitor_landings(spark: SparkSession, landings: DataFrame, tables: MonitorTables) -> None:
    """Add every new batch of `landings`, oldest first."""
    each_new_batch(spark, landings, tables.progress, lambda rows, number: add_batch(spark, tables, rows, number))


def read_alerts(spark: SparkSession, tables: MonitorTables) -> DataFrame:
    """Every alert that a batch raised or cleared."""
    return read_table(spark, tables.alerts, LOG, missing_ok=True)
