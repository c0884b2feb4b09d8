"""Small helpers the corpus operators share: reading, keying and batching of document columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table, run_folder, table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return read_table(spark, table_path(folder, "documents"))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as long) and the text, under fixed names, so other columns can't clash."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


_written: list[list[str]] = []


@contextmanager
def written_tables() -> Iterator[list[str]]:
    """The paths of the tables that `staged` writes inside the block, in order."""
    paths: list[str] = []
    _written.append(paths)
    try:
        yield paths
    finally:
        _written.pop()


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that `staged` wrote in this run, once nothing reads them any more."""
    for name in paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs a re-read and not a recomputation.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    for paths in _written:
        paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text of an Arrow column; a missing text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def strings(column: pa.Array) -> list[str]:
    """Each text of an Arrow column; a missing text is empty."""
    return [x or "" for x in column.to_pylist()]


def blocks(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds at most `max_bytes` of text, or a single longer one."""
    for batch in batches:
        sizes = pc.binary_length(batch[text]).fill_null(0).to_pylist()
        begin = held = 0
        for row, size in enumerate(sizes):
            if row > begin and held + size > max_bytes:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += size
        if begin < len(sizes):
            yield batch.slice(begin)
