"""Date-range backfill: rebuild the Silver dates of a range from Bronze.

Deduplicating only the rows inside the range would revive copies whose
survivor lies outside it. One grouping of all valid Bronze rows by id therefore
finds each id's survivor, in the full-refresh order, and whether the id has a row in the
range. Survivors dated in the range replace the range's partitions. Where
the survivor of such an id has moved into or out of the range, the other date
is rewritten too, so no id is lost or kept twice. Gold hourly is recomputed for
all rewritten dates. Rerunning the same range rewrites the same content.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.operators.cleaning import SURVIVOR_ORDER, keep_valid
from ledgerflow.plans.maintenance import collect_dates, publish_dates, refresh_gold_dates, remove_staged, stage_dates
from ledgerflow.plans.medallion import PARTITION, MedallionTables, read_silver, with_event_date
from ledgerflow.sources.tables import write_table

FIVE = list(schemas.SILVER_COLUMNS)
_STORED = T.StructType([*schemas.SILVER.fields, T.StructField(PARTITION, T.DateType())])


def _utc_midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def range_bounds(start: dt.date, end: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """[start 00:00 UTC, day after end 00:00 UTC) for an inclusive date range."""
    return _utc_midnight(start), _utc_midnight(end + dt.timedelta(days=1))


def in_range(ts: str, start: dt.date, end: dt.date):
    lo, hi = range_bounds(start, end)
    return (F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi))


def backfill(spark: SparkSession, bronze: DataFrame, tables: MedallionTables, start: dt.date, end: dt.date) -> None:
    """Rewrite Silver dates start..end (inclusive, UTC) from `bronze`, then Gold for the rewritten dates."""
    staging = tables.staging(f"backfill-{uuid.uuid4().hex[:12]}")
    survivor = F.min(F.struct(*SURVIVOR_ORDER)).alias("row")
    seen = F.max(in_range("timestamp", start, end)).alias("seen")
    per_id = keep_valid(bronze.select(*FIVE)).groupBy("transaction_id").agg(survivor, seen).where("seen")
    write_table(with_event_date(per_id.select("transaction_id", "row.*").select(*FIVE)), f"{staging}/winners")
    winners = spark.read.schema(_STORED).parquet(f"{staging}/winners")

    range_dates = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    silver = read_silver(spark, tables, with_partition=True)

    def outside(rows: DataFrame) -> DataFrame:
        return rows.where(~F.col(PARTITION).isin(*[F.lit(d) for d in range_dates]))

    stale = outside(silver).join(winners.select("transaction_id"), "transaction_id", "left_semi")
    arrived = outside(winners).join(silver, FIVE, "left_anti")
    left = stale.join(winners, FIVE, "left_anti")
    other_dates = collect_dates(arrived.select(PARTITION).unionByName(left.select(PARTITION)))
    dates = [*range_dates, *other_dates]

    kept = silver.where(F.col(PARTITION).isin(*[F.lit(d) for d in other_dates])).join(
        winners.select("transaction_id"), "transaction_id", "left_anti"
    )
    content = winners.where(F.col(PARTITION).isin(*[F.lit(d) for d in dates])).unionByName(kept)
    stage_dates(spark, content, dates, staging)
    publish_dates(spark, tables.silver, _STORED, staging, tables.clustered_silver)
    refresh_gold_dates(spark, tables, dates)
    remove_staged(spark, staging)
