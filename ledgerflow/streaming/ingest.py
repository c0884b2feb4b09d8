"""Continuous ingest: decode delivered messages and append accepted ones to Bronze.

Each micro-batch is decoded with the same strict rules as batch decoding.
Accepted deliveries land in Bronze and rejected ones, with message_id,
payload and reason, in a reject table. Both are written into a folder named
for the micro-batch id, replacing that folder, so a micro-batch replayed
after a failure lands its rows once; the checkpoint records which source files
were consumed, so a restart neither loses nor repeats rows. Nothing is
deduplicated or filtered by amount: every accepted delivery lands.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas
from ledgerflow.sources.messages import decode_messages, split_decoded
from ledgerflow.sources.tables import read_table, write_table

BATCH = "batch_id"
# Folder in Bronze for compacted copies of its batches; the underscore hides it from plain readers and streams.
COMPACTED = "_compacted"
# Messages of one micro-batch that share a file.
LANDED_FILE_ROWS = 200_000

REJECTS = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def message_stream(
    spark: SparkSession, folder: str, file_pattern: str = "*.parquet", max_files_per_batch: int | None = None
) -> DataFrame:
    """The delivered-message log in `folder` as a stream, with its declared schema."""
    reader = (
        spark.readStream.schema(schemas.MESSAGES)
        .option("pathGlobFilter", file_pattern)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def ingest_stream(
    messages: DataFrame,
    bronze: str,
    rejects: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    landed: Callable[[str], None] | None = None,
) -> StreamingQuery:
    """Start the ingest of a message stream into Bronze and the reject table.

    Messages are dealt out evenly before they are decoded, as a large file may be readable by one task only.
    They are counted once decoded, so that a small micro-batch still lands in one file.
    `landed` is called with each Bronze folder that was written.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        dealt = batch.withColumn("__place", F.monotonically_increasing_id()).repartition("__place").drop("__place")
        decoded = decode_messages(dealt).persist()
        files = decoded.count() // LANDED_FILE_ROWS + 1
        accepted, rejected = split_decoded(decoded.coalesce(files))
        write_table(accepted, f"{bronze}/{BATCH}={batch_id}")
        write_table(rejected, f"{rejects}/{BATCH}={batch_id}")
        decoded.unpersist()
        if landed:
            landed(f"{bronze}/{BATCH}={batch_id}")

    writer = messages.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


@dataclass(frozen=True)
class LandedFolders:
    """The folders that together hold each landed row once, the numbers of the batches among them, and replaced folders."""

    current: list[str]
    batches: list[int]
    replaced: list[str]


def landed_folders(spark: SparkSession, bronze: str) -> LandedFolders:
    """Which folders of a landed Bronze to read. Only complete ones count, those that Spark has marked with _SUCCESS."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(bronze).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def complete(pattern: str) -> dict[int, str]:
        names = [m.getPath().getParent().getName() for m in files.globStatus(path(f"{bronze}/{pattern}=*/_SUCCESS")) or []]
        numbers = [int(name.split("=")[1]) for name in names]
        return {n: f"{bronze}/{pattern}={n}" for n in numbers}

    copies, batches = complete(f"{COMPACTED}/upto"), complete(BATCH)
    upto = max(copies, default=-1)
    later = sorted(n for n in batches if n > upto)
    replaced = [f for n, f in copies.items() if n < upto] + [f for n, f in batches.items() if n <= upto]
    return LandedFolders([f for n, f in copies.items() if n == upto] + [batches[n] for n in later], later, sorted(replaced))


def read_landed_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """Bronze rows landed by the ingest, whether compacted since or not; none if nothing has landed yet."""
    folders = landed_folders(spark, bronze).current
    if not folders:
        return spark.createDataFrame([], schemas.BRONZE)
    return spark.read.schema(schemas.BRONZE).option("recursiveFileLookup", "true").parquet(*folders)


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    stored = T.StructType([*REJECTS.fields, T.StructField(BATCH, T.LongType())])
    return read_table(spark, rejects, stored, missing_ok=True).drop(BATCH)
