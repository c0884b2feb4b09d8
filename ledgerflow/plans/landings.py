"""Work through successive Bronze batches of one table, oldest first and each once.

A batch is all rows that share `landed_at`. Its number is that time in microseconds since 1970.
Once a batch is done, its number is written down. After a stop, the next run goes on with the first
batch that isn't, so what is done with a batch must give the same result when it is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.incremental import merge_batch
from ledgerflow.plans.medallion import MedallionTables
from ledgerflow.sources.tables import read_table, write_table

SOURCE = "landings"


def each_new_batch(
    spark: SparkSession, landings: DataFrame, progress: str, process: Callable[[DataFrame, int], None]
) -> None:
    """Call `process(rows, number)` for every batch of `landings` that the table `progress` doesn't list yet."""
    done = {r[0] for r in read_table(spark, progress, "number long, batch long", missing_ok=True).select("number").collect()}
    found = {r[0] for r in landings.select(F.unix_micros("landed_at")).distinct().collect()}
    for number in sorted(found - done):
        rows = landings.where(F.col("landed_at") == F.timestamp_micros(F.lit(number))).drop("landed_at")
        process(rows, number)
        write_table(spark.createDataFrame([(number,)], "number long").coalesce(1), f"{progress}/batch={number}")


def merge_landings(spark: SparkSession, landings: DataFrame, tables: MedallionTables) -> None:
    """Merge every new batch into Silver and Gold, and log the published hourly figures that each one changes."""
    each_new_batch(
        spark,
        landings,
        f"{tables.root}/merged_landings",
        lambda rows, number: merge_batch(spark, rows, tables, number, SOURCE, log_figures=True),
    )
