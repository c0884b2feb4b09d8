"""Incremental refresh: merge newly landed Bronze rows into Silver and Gold.

New Bronze files are read as a file stream with `trigger(availableNow=True)`;
the stream's checkpoint records which files were processed, so a restart
repeats nothing and a run with no new files changes nothing. Each micro-batch
is merged by `merge_batch`:

1. Candidates: the batch's valid rows, reduced to one per id.
2. Current survivors of those ids are fetched from the Silver dates that hold them.
3. One grouped pass over current survivors and candidates picks the winner
   with the same survivor order as the full refresh, so the result equals a
   full refresh over all Bronze landed so far, and keeps the current row to
   tell which ids change.
4. The new content of every Silver date whose rows change is staged: the dates
   of new winners and of the survivors they replace, which may lie on other
   days. Only then is Silver rewritten, from the staged copy.
5. Gold hourly is recomputed from Silver for those dates, and Gold totals are
   rolled up again.

A micro-batch that is replayed after a stop finds its staged copy and publishes
it again, so all three tables end up as if it had run once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.operators.cleaning import SURVIVOR_ORDER
from ledgerflow.plans import restatements
from ledgerflow.plans.maintenance import (
    collect_dates,
    publish_dates,
    refresh_gold_dates,
    remove_staged,
    stage_dates,
    staged_dates,
)
from ledgerflow.plans.medallion import PARTITION, MedallionTables, read_silver, with_event_date
from ledgerflow.plans.silver import to_silver
from ledgerflow.sources.tables import read_table, write_table

FIVE = list(schemas.SILVER_COLUMNS)
_OLD_ROW = T.StructType([*(schemas.SILVER[c] for c in SURVIVOR_ORDER), T.StructField(PARTITION, T.DateType())])


def current_survivors(silver: DataFrame, candidates: DataFrame) -> DataFrame:
    """The Silver rows of the candidates' ids.

    A first pass over Silver's ids alone finds the dates that hold them, since
    the date is a partition value and not a column of the files. Whole rows are
    then read from those dates only.
    """
    ids = candidates.select("transaction_id")
    dates = collect_dates(silver.select("transaction_id", PARTITION).join(ids, "transaction_id", "left_semi"))
    found = silver.where(F.col(PARTITION).isin(*[F.lit(d) for d in dates]))
    return found.join(ids, "transaction_id", "left_semi")


def _changed_survivors(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Ids whose survivor changes: one grouped pass over the current Silver
    rows of the batch's ids and the batch's candidates, taking the winner
    (smallest in survivor order, as in the full refresh) and the current row.
    Columns: the five of the new survivor, old_date, old_timestamp and old_type
    (NULL for ids new to Silver)."""
    order = [*SURVIVOR_ORDER]
    old = F.struct(*order, PARTITION)
    tagged = current.select("transaction_id", *order, old.alias("__old")).unionByName(
        candidates.select("transaction_id", *order, F.lit(None).cast(_OLD_ROW).alias("__old"))
    )
    per_id = tagged.groupBy("transaction_id").agg(
        F.min(F.struct(*order)).alias("__win"), F.max("__old").alias("__old")
    )
    moved = F.col("__old").isNull() | (F.col("__win") != F.struct(*[F.col(f"__old.{c}") for c in order]))
    return per_id.where(moved).select(
        "transaction_id",
        *[F.col(f"__win.{c}").alias(c) for c in order],
        F.col(f"__old.{PARTITION}").alias("old_date"),
        F.col("__old.timestamp").alias("old_timestamp"),
        F.col("__old.transaction_type").alias("old_type"),
    ).select(*FIVE, "old_date", "old_timestamp", "old_type")


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    tables: MedallionTables,
    batch_id: int,
    source: str = "manual",
    log_figures: bool = False,
) -> None:
    """Merge one batch of Bronze rows into Silver and Gold (see module docstring).

    `source` tells streams with batch numbers of their own apart. With `log_figures`, the
    hourly figures that the batch changes are logged with their old and new values.
    """
    staging = tables.staging(f"merge-{source}-{batch_id}")
    if staged_dates(spark, staging) is None:
        _plan_merge(spark, batch, tables, batch_id, source, staging, log_figures)
    stored = read_silver(spark, tables, with_partition=True).schema
    dates = publish_dates(spark, tables.silver, stored, staging, tables.clustered_silver)
    refresh_gold_dates(spark, tables, dates)
    if log_figures and dates:
        restatements.log_figures(spark, tables, staging, source, batch_id)
    remove_staged(spark, staging)


def _plan_merge(
    spark: SparkSession,
    batch: DataFrame,
    tables: MedallionTables,
    batch_id: int,
    source: str,
    staging: str,
    log_figures: bool,
) -> None:
    """Stage the new content of the Silver dates that the batch changes, and record the changes."""
    write_table(to_silver(batch), f"{staging}/candidates")
    candidates = spark.read.schema(schemas.SILVER).parquet(f"{staging}/candidates")

    silver = read_silver(spark, tables, with_partition=True)
    changes = _changed_survivors(current_survivors(silver, candidates), candidates)
    write_table(changes, f"{staging}/changes")
    changes = spark.read.schema(changes.schema).parquet(f"{staging}/changes")

    new_rows = with_event_date(changes.select(*FIVE))
    dates = collect_dates(new_rows.select(PARTITION).unionByName(changes.select(F.col("old_date").alias(PARTITION))))
    if dates:
        record_changes(changes, tables, batch_id, source)
        if log_figures:
            restatements.stage_figures(spark, tables, changes, staging)
    keep = silver.where(F.col(PARTITION).isin(*[F.lit(d) for d in dates])).join(
        changes.select("transaction_id"), "transaction_id", "left_anti"
    )
    stage_dates(spark, keep.unionByName(new_rows), dates, staging)


AUDIT = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("change", T.StringType()),
    T.StructField("old_timestamp", T.TimestampType()),
    T.StructField("new_timestamp", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def record_changes(changes: DataFrame, tables: MedallionTables, batch_id: int, source: str) -> None:
    """Keep an audit of the ids whose Silver survivor a batch adds or replaces.

    Called before Silver is touched, and only when the batch changes
    something: a replay that finds Silver already updated computes no
    changes and leaves the first record in place.
    """
    audit = changes.select(
        "transaction_id",
        F.when(F.col("old_timestamp").isNull(), F.lit("new")).otherwise(F.lit("replaced")).alias("change"),
        "old_timestamp",
        F.col("timestamp").alias("new_timestamp"),
    )
    write_table(audit, f"{tables.changes}/source={source}/batch_id={batch_id}")


def read_changes(spark: SparkSession, tables: MedallionTables) -> DataFrame:
    """The survivor-change audit of all merged batches; no rows if none changed anything."""
    return read_table(spark, tables.changes, AUDIT, missing_ok=True)


def refresh_incremental(
    spark: SparkSession,
    landing: str,
    tables: MedallionTables,
    checkpoint: str,
    file_pattern: str = "*.parquet",
    max_files_per_batch: int | None = None,
) -> None:
    """Process every Bronze file under `landing` (matching `file_pattern`, in
    any subfolder) that the checkpoint has not seen, then stop."""
    reader = (
        spark.readStream.schema(schemas.BRONZE)
        .option("pathGlobFilter", file_pattern)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    source = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda df, batch_id: merge_batch(spark, df, tables, batch_id, source))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
