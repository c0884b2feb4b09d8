"""Table helpers, and tables stored as one file or as a folder of part files."""

import os

import pytest
from pyspark.errors import AnalysisException

from ledgerflow import jobs, schemas
from ledgerflow.sources.tables import read_table, run_folder, workspace_root


def test_missing_tables(spark, tmp_path):
    missing = str(tmp_path / "nothing")
    assert read_table(spark, missing, schemas.SILVER, missing_ok=True).count() == 0
    with pytest.raises(AnalysisException):
        read_table(spark, missing, schemas.SILVER)


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = workspace_root(spark)
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    """The smallest tables, each as a folder of three part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in (jobs.BRONZE, jobs.ARRIVALS, jobs.MESSAGES):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return source, root


@pytest.mark.parametrize(
    "job", ["incremental_refresh", "incremental_gold_totals", "bronze_ingest_stream", "stream_reject_counts", "scheduled_run"]
)
def test_folder_tables_give_the_same_rows(spark, folder_tables, job):
    one_file, folder = (sorted(map(str, getattr(jobs, job)(spark, d).collect())) for d in folder_tables)
    assert one_file == folder and one_file


def test_streaming_silver_reads_folder_tables(spark, folder_tables):
    # Which copy of an id comes first depends on the order of the files, the ids don't.
    one_file, folder = (jobs.stream_silver(spark, d).select("transaction_id").distinct().count() for d in folder_tables)
    assert one_file == folder > 0
