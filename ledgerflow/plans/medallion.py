"""Full medallion refresh: Bronze -> Silver -> Gold totals and Gold hourly.

Silver is written once, partitioned by UTC event date, then read back; both
Gold tables derive from that snapshot, so the three tables always agree even
while Bronze keeps growing. Each table is replaced as a whole, so rerunning
after a partial failure repairs all three.

Silver is partitioned by event date so incremental refreshes and backfills
rewrite only the dates they touch, and Gold hourly likewise. It is computed from the Silver snapshot (one scan of
three columns), and Gold totals are rolled up from it instead of scanning
Silver a second time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.functions.timecols import utc_date
from ledgerflow.operators.aggregates import hourly_totals, roll_up_hours
from ledgerflow.plans.silver import to_silver
from ledgerflow.sources.clustered import ClusteredTable
from ledgerflow.sources.tables import read_table, write_table

PARTITION = "event_date"

_SILVER_STORED = T.StructType([*schemas.SILVER.fields, T.StructField(PARTITION, T.DateType())])
_HOURLY_STORED = T.StructType([*schemas.GOLD_HOURLY.fields, T.StructField(PARTITION, T.DateType())])


@dataclass(frozen=True)
class MedallionTables:
    """Locations of the Silver and Gold tables under one root folder.

    With `silver_buckets`, Silver is also clustered by transaction id, in that many parts
    a date. Merges then find and replace survivors without shuffling it.
    """

    root: str
    silver_buckets: int = 0

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def clustered_silver(self) -> ClusteredTable | None:
        if not self.silver_buckets:
            return None
        return ClusteredTable(self.silver, _SILVER_STORED, PARTITION, "transaction_id", self.silver_buckets)

    @property
    def gold_totals(self) -> str:
        return f"{self.root}/gold_totals"

    @property
    def gold_hourly(self) -> str:
        return f"{self.root}/gold_hourly"

    @property
    def changes(self) -> str:
        return f"{self.root}/silver_changes"

    @property
    def restatements(self) -> str:
        return f"{self.root}/gold_restatements"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}"


def with_event_date(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumn(PARTITION, utc_date(ts))


def read_silver(spark: SparkSession, tables: MedallionTables, with_partition: bool = False) -> DataFrame:
    """Silver as written (empty if it was never written)."""
    clustered = tables.clustered_silver
    df = clustered.read(spark) if clustered else read_table(spark, tables.silver, _SILVER_STORED, missing_ok=True)
    return df if with_partition else df.select(*schemas.SILVER_COLUMNS)


def read_gold_hourly(spark: SparkSession, tables: MedallionTables) -> DataFrame:
    """Gold hourly as written (empty if it was never written)."""
    return read_table(spark, tables.gold_hourly, _HOURLY_STORED, missing_ok=True).drop(PARTITION)


def read_gold_totals(spark: SparkSession, tables: MedallionTables) -> DataFrame:
    """Gold totals as written (empty if they were never written)."""
    return read_table(spark, tables.gold_totals, schemas.GOLD_TOTALS, missing_ok=True)


def by_date(df: DataFrame) -> DataFrame:
    """Cluster rows by date before a date-partitioned write.

    The rebalance hint adds one shuffle on the date and lets adaptive
    execution give each date as many tasks as its size needs: a small date
    becomes one file, a large date several files of the advisory size. Without
    it every task of the preceding shuffle would write one file per date it
    holds, which at scale means millions of small files.
    """
    return df.hint("rebalance", PARTITION)


def write_silver(silver: DataFrame, tables: MedallionTables) -> None:
    """Replace Silver with `silver` (five columns), partitioned by event date
    into files of the advisory size, or into the buckets asked for."""
    rows = with_event_date(silver.select(*schemas.SILVER_COLUMNS))
    if tables.clustered_silver:
        tables.clustered_silver.replace(rows)
    else:
        write_table(by_date(rows), tables.silver, partition_by=(PARTITION,))


def write_gold(spark: SparkSession, tables: MedallionTables) -> None:
    """Rebuild both Gold tables from the Silver table as written."""
    snapshot = read_silver(spark, tables)
    hourly = with_event_date(hourly_totals(snapshot), "hour_window")
    write_table(by_date(hourly), tables.gold_hourly, partition_by=(PARTITION,))
    write_gold_totals(spark, tables)


def write_gold_totals(spark: SparkSession, tables: MedallionTables) -> None:
    """Replace Gold totals with the roll-up of Gold hourly."""
    totals = roll_up_hours(read_gold_hourly(spark, tables))
    write_table(totals.coalesce(1), tables.gold_totals)


def refresh(spark: SparkSession, bronze: DataFrame, tables: MedallionTables) -> DataFrame:
    """Full refresh from all of `bronze`; returns Gold totals as written."""
    write_silver(to_silver(bronze), tables)
    write_gold(spark, tables)
    return read_gold_totals(spark, tables)


# The Gold tables stated in Spark SQL over a Silver view; equal to the
# DataFrame operators above and kept as a second, declarative formulation.
GOLD_TOTALS_SPARK_SQL = """
SELECT transaction_type,
       count(*) AS total_transactions,
       coalesce(CAST(sum(try_cast(amount AS DECIMAL(28, 6))) AS DOUBLE), 0D)
         + sum(amount - coalesce(CAST(try_cast(amount AS DECIMAL(28, 6)) AS DOUBLE), 0D)) AS total_amount
FROM {silver}
GROUP BY transaction_type
"""

GOLD_HOURLY_SPARK_SQL = """
SELECT transaction_type,
       count(*) AS total_transactions,
       coalesce(CAST(sum(try_cast(amount AS DECIMAL(28, 6))) AS DOUBLE), 0D)
         + sum(amount - coalesce(CAST(try_cast(amount AS DECIMAL(28, 6)) AS DOUBLE), 0D)) AS total_amount,
       window(timestamp, '1 hour').start AS hour_window
FROM {silver}
GROUP BY transaction_type, window(timestamp, '1 hour')
"""


def gold_sql(spark: SparkSession, silver: DataFrame, model: str) -> DataFrame:
    """Gold totals (`model='totals'`) or hourly (`model='hourly'`) written as SQL over Silver."""
    text = {"totals": GOLD_TOTALS_SPARK_SQL, "hourly": GOLD_HOURLY_SPARK_SQL}[model]
    return spark.sql(text, silver=silver)

