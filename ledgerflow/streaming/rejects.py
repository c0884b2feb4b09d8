"""A running count of rejected messages per reason and publish hour.

The stream keeps one counter per (publish hour, reason) in its state store
and, in complete mode, rewrites the whole (small) result table after each
micro-batch. No watermark applies, so a delivery counts however late it is;
the state holds one row per hour and reason, bounded by the time span. The
final table does not depend on how the stream was split into micro-batches,
and the checkpointed state means a restart neither loses nor double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.timecols import utc_hour_start
from ledgerflow.sources.messages import REJECTED, decode_messages
from ledgerflow.sources.tables import write_table


def reject_counts(messages: DataFrame) -> DataFrame:
    """Rejected deliveries per publish hour and reason (batch or streaming input)."""
    return (
        decode_messages(messages)
        .where(F.col("status") == F.lit(REJECTED))
        .groupBy(utc_hour_start("publish_time").alias("publish_hour"), "reason")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def reject_counts_stream(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping `table` equal to the reject counts of everything seen so far.

    The counts are shuffled into one file, so that each state partition is still updated by a task of its own.
    """
    writer = (
        reject_counts(messages)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, _: write_table(df.repartition(1), table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
