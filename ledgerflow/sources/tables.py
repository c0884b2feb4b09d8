"""Reading and writing tables, and the folder a job writes into.

Tables are Parquet folders (any Spark file format works). Bronze and the
message log are read with their declared schemas, never inferred, so a file
with extra or reordered columns still yields the documented shape.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a folder of tables (a file `name.parquet`)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Location of table `name` for a file stream, whether it is one file or a folder of part files.

    Streams refuse the path of a single file, but take a pattern that matches it.
    """
    return table_path(root, name)[:-1] + "[t]"


def read_table(
    spark: SparkSession, path: str, schema=None, format: str = "parquet", missing_ok: bool = False, **options
) -> DataFrame:
    """Scan a whole table; with `schema`, read exactly those columns and types.

    With `missing_ok` (and a schema), a table that does not exist yet reads
    as empty, so a first incremental run can start from nothing.
    """
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as err:
        if missing_ok and schema is not None and err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Bronze table with the declared eight-column Bronze schema."""
    return read_table(spark, path, schemas.BRONZE)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Scan a delivered-message log with its declared schema."""
    return read_table(spark, path, schemas.MESSAGES)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    format: str = "parquet",
    dynamic: bool = False,
    **options,
) -> None:
    """Write a DataFrame as a table, replacing earlier contents by default.

    With `dynamic=True` an overwrite replaces only the partitions present in
    `df` and leaves every other partition as written.
    """
    writer = df.write.format(format).mode(mode).options(**options)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the session's checkpoint directory.

    On a cluster `spark.checkpoint.dir` must name shared storage. Only a
    local-mode session without one gets a fresh folder on this machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledgerflow jobs")
    root = tempfile.mkdtemp(prefix="ledgerflow-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one job run under the workspace root."""
    return f"{workspace_root(spark)}/ledgerflow/{label}-{uuid.uuid4().hex[:12]}"
