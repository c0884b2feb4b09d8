"""The end-to-end run: land new messages in Bronze, then refresh Silver and Gold.

The ingest stream runs with `availableNow`, so the refresh starts only after
every message delivered so far has landed (or been rejected), and reads the
landed Bronze with its declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import medallion
from ledgerflow.plans.medallion import MedallionTables
from ledgerflow.streaming import ingest


@dataclass(frozen=True)
class RunTables:
    """Bronze, rejects, checkpoints and the medallion tables under one root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/ingest"

    @property
    def medallion(self) -> MedallionTables:
        return MedallionTables(f"{self.root}/medallion")


def ingest_and_refresh(
    spark: SparkSession,
    messages_folder: str,
    tables: RunTables,
    file_pattern: str = "*.parquet",
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Land every new message file of `messages_folder`, then fully refresh
    Silver and Gold from all Bronze landed so far, and from `earlier` rows if
    Bronze began elsewhere; returns Gold totals."""
    query = ingest.ingest_stream(
        ingest.message_stream(spark, messages_folder, file_pattern),
        bronze=tables.bronze,
        rejects=tables.rejects,
        checkpoint=tables.checkpoint,
    )
    query.awaitTermination()
    bronze = ingest.read_landed_bronze(spark, tables.bronze)
    if earlier is not None:
        bronze = earlier.unionByName(bronze)
    return medallion.refresh(spark, bronze, tables.medallion)
