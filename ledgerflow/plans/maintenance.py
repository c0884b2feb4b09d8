"""Date-partition maintenance shared by incremental refresh and backfill.

Silver is partitioned by UTC event date. A change is staged
in full under the table root's staging folder first, then published with a
dynamic partition overwrite, so no write ever reads the table it replaces.
Dates whose new content is empty are overwritten with an empty file, since a
dynamic overwrite leaves a partition alone when no row names it.

The lists of dates handled here come from calendars (the days touched),
so collecting them to the driver is bounded by the time span, not the data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.aggregates import hourly_totals
from ledgerflow.plans.medallion import (
    PARTITION,
    MedallionTables,
    by_date,
    read_silver,
    with_event_date,
    write_gold_totals,
)
from ledgerflow.sources.clustered import ClusteredTable
from ledgerflow.sources.tables import read_table, write_table


def collect_dates(df: DataFrame, col: str = PARTITION) -> list[dt.date]:
    """Distinct dates of a calendar-sized DataFrame, sorted."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


def stage_dates(spark: SparkSession, content: DataFrame, dates: Iterable[dt.date], staging: str) -> None:
    """Write the new content of the `dates` partitions of a table to the `staging` folder, to be published later."""
    write_table(by_date(content), f"{staging}/rows", partition_by=(PARTITION,))
    # The dates come last: a staged copy counts as complete once they are there.
    listed = spark.createDataFrame([(d,) for d in sorted(set(dates))], f"{PARTITION} date")
    write_table(listed.coalesce(1), f"{staging}/dates")


def publish_dates(
    spark: SparkSession, table: str, schema: T.StructType, staging: str, clustered: ClusteredTable | None = None
) -> list[dt.date]:
    """Make the staged dates of `table` hold exactly what was staged; other dates keep their files.

    Publishing the same staged copy again gives the same table, also after a
    stop between any two writes. `clustered` takes the place of `table` if given. Returns the dates.
    """
    dates = staged_dates(spark, staging)
    if not dates:
        return []
    rows = read_table(spark, f"{staging}/rows", schema)
    written = set(collect_dates(rows))
    if clustered:
        if written:
            clustered.replace_partitions(rows)
        for d in dates:
            if d not in written:
                clustered.empty_partition(spark, d)
        return dates
    if written:
        write_table(rows, table, partition_by=(PARTITION,), dynamic=True)
    empty = rows.drop(PARTITION).limit(0)
    for d in dates:
        if d not in written:
            write_table(empty, f"{table}/{PARTITION}={d.isoformat()}")
    return dates


def staged_dates(spark: SparkSession, staging: str) -> list[dt.date] | None:
    """The dates of a staged copy, or None if it is not complete."""
    try:
        return collect_dates(read_table(spark, f"{staging}/dates"))
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def refresh_gold_dates(spark: SparkSession, tables: MedallionTables, dates: Iterable[dt.date]) -> None:
    """Recompute Gold hourly for `dates` from Silver as written, keep the files
    of every other date, then roll Gold totals up again.

    Nothing is read from the Gold table that is replaced, so a run that stops
    here can be repeated.
    """
    dates = sorted(set(dates))
    if not dates:
        return
    silver = read_silver(spark, tables, with_partition=True).where(F.col(PARTITION).isin(*[F.lit(d) for d in dates]))
    hourly = with_event_date(hourly_totals(silver.drop(PARTITION)), "hour_window")
    staging = tables.staging(f"gold-hourly-{uuid.uuid4().hex[:12]}")
    stage_dates(spark, hourly, dates, staging)
    publish_dates(spark, tables.gold_hourly, hourly.schema, staging)
    remove_staged(spark, staging)
    write_gold_totals(spark, tables)


def remove_staged(spark: SparkSession, staging: str) -> None:
    """Delete a staging folder that this run has written and published.

    The list of dates goes first. If the deletion stops half-way, what is left then counts
    as incomplete and is never published again.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.delete(path(f"{staging}/dates"), True)
    files.delete(path(staging), True)
