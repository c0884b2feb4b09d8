"""Landed Bronze as a store whose many small files are merged into few.

Ingest lands every micro-batch in a folder of its own, `batch_id=N`. Compaction copies all rows landed up
to some batch M into a few files under `_compacted/upto=M`. The copy counts from the moment Spark
marks it as complete; until then readers take the batches, from then on the copy and the batches after M.
Nothing they need is ever changed in place, so a stop at any point loses and repeats nothing, batches that
land meanwhile are kept, and a micro-batch that is replayed later is not read again.

The batches of one Bronze must come from one stream checkpoint, which numbers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas
from ledgerflow.functions.timecols import utc_date
from ledgerflow.sources.tables import write_table
from ledgerflow.streaming import ingest

#: Rows of one publish date that share a file.
FILE_ROWS = 1_000_000


class BronzeStore:
    """Bronze under a root folder, with the rejects and the checkpoint of its ingest.

    It deletes only folders that it wrote itself; what earlier runs left behind is listed instead.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.bronze = f"{root}/bronze"
        self._made: set[str] = set()

    def ingest(self, messages: DataFrame, **how) -> StreamingQuery:
        """Start landing a message stream (see `ingest.ingest_stream`)."""
        return ingest.ingest_stream(
            messages,
            bronze=self.bronze,
            rejects=f"{self.root}/rejects",
            checkpoint=f"{self.root}/_checkpoints/ingest",
            landed=self._made.add,
            **how,
        )

    def read(self) -> DataFrame:
        """Every landed row, once."""
        return ingest.read_landed_bronze(self.spark, self.bronze)

    def compact(self) -> None:
        """Copy all landed rows into few files, and let readers use those from now on.

        Rows are dealt by publish date, so a date lies in one file for every million rows it has, and small
        dates share files. The row's place in its present file splits large dates, so copies of a message can't pile up.
        """
        landed = ingest.landed_folders(self.spark, self.bronze)
        if not landed.batches:
            return
        rows = self.read().withColumn("publish_date", utc_date("publish_time")).withColumn("row", F.col("_metadata.row_index"))
        # One row per date, so this side of the join is small.
        shares = rows.groupBy(F.col("publish_date").alias("date")).agg(F.ceil(F.count("*") / FILE_ROWS).alias("files"))
        dealt = rows.join(shares, F.col("publish_date").eqNullSafe(F.col("date"))).withColumn("share", F.pmod("row", "files"))
        target = f"{self.bronze}/{ingest.COMPACTED}/upto={max(landed.batches)}"
        write_table(dealt.repartition("publish_date", "share").select(*schemas.BRONZE_COLUMNS), target)
        self._made.add(target)

    def remove_replaced(self) -> list[str]:
        """Delete the folders that a compacted copy has replaced, once no reader uses them any more.

        Returns the replaced folders that another run wrote; they stay.
        """
        replaced = ingest.landed_folders(self.spark, self.bronze).replaced
        files = self.spark._jvm.org.apache.hadoop.fs.Path
        for folder in self._made.intersection(replaced):
            path = files(folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return sorted(set(replaced) - self._made)


def files_by_date(rows: DataFrame) -> DataFrame:
    """Per UTC publish date: rows, and data files that hold any of them. `rows` must come straight from files."""
    return rows.groupBy(utc_date("publish_time").alias("publish_date")).agg(
        F.count("*").alias("row_count"), F.count_distinct("_metadata.file_path").alias("files")
    )


def land_and_compact(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Land a message stream in a new Bronze under `root`, compact it, and return its files per date before and after."""
    store = BronzeStore(spark, root)
    store.ingest(messages).awaitTermination()
    before = files_by_date(store.read()).select(F.col("publish_date").alias("date"), F.col("files").alias("files_before")).checkpoint()
    store.compact()
    store.remove_replaced()
    after = files_by_date(store.read()).withColumnRenamed("files", "files_after")
    joined = after.join(before, F.col("publish_date").eqNullSafe(F.col("date")))
    return joined.select("publish_date", "row_count", "files_before", "files_after")
