"""Structured Streaming jobs: dedup within the watermark, closed hours, restarts, batch splits."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs, schemas
from ledgerflow.sources.messages import decode_messages, split_decoded
from ledgerflow.streaming import ingest, rejects


def ts(h, m):
    return dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc)


# Made-up deposits arriving in four files: a repeat within a file, a repeat
# across files, an out-of-order row, a row advancing the watermark and one
# row (s6) later than the 15-minute bound.
FILES = [
    [("s1", 10.0, ts(10, 5)), ("s2", 20.0, ts(10, 50)), ("s1", 10.0, ts(10, 5))],
    [("s2", 20.0, ts(10, 50)), ("s3", 5.0, ts(10, 45)), ("s4", 40.0, ts(11, 30))],
    [("s5", 1.0, ts(12, 20))],
    [("s6", 99.0, ts(10, 10)), ("s7", 2.0, ts(12, 25))],
]


def _land_files(spark, folder):
    base = time.time() - 100
    for i, rows in enumerate(FILES):
        data = [(tid, "ACC-1001", amount, "DEPOSIT", t, None, 100 * i + j, t) for j, (tid, amount, t) in enumerate(rows)]
        path = f"{folder}/f{i}"
        spark.createDataFrame(data, schemas.BRONZE).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(f"{path}/{name}", f"{folder}/file{i}.parquet")
                os.utime(f"{folder}/file{i}.parquet", (base + 10 * i, base + 10 * i))


def _split_messages(spark, data_dir, folder, parts):
    jobs.messages(spark, data_dir).repartition(parts).write.parquet(folder)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_lands_every_accepted_delivery_once(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    landing = str(tmp_path / "msgs")
    _split_messages(spark, data_dir, landing, 3)
    out = str(tmp_path / "ingest")
    stream = ingest.message_stream(spark, landing, max_files_per_batch=1)
    for _ in range(2):
        ingest.ingest_stream(stream, f"{out}/bronze", f"{out}/rejects", f"{out}/ck").awaitTermination()
    landed = ingest.read_landed_bronze(spark, f"{out}/bronze")
    rejected = ingest.read_rejects(spark, f"{out}/rejects")
    expected, expected_rejects = split_decoded(decode_messages(jobs.messages(spark, data_dir)))
    assert landed.count() == expected.count()
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0
    assert rejected.count() == expected_rejects.count()
    assert landed.count() + rejected.count() == jobs.messages(spark, data_dir).count()
    assert landed.where(F.col("data").isNotNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reject_counts_do_not_depend_on_batches_or_restarts(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    landing = str(tmp_path / "msgs")
    _split_messages(spark, data_dir, landing, 4)
    table = str(tmp_path / "counts")
    stream = ingest.message_stream(spark, landing, max_files_per_batch=1)
    for _ in range(2):
        rejects.reject_counts_stream(stream, table, str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(table)
    expected = rejects.reject_counts(jobs.messages(spark, data_dir))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert jobs.stream_reject_counts(spark, data_dir).exceptAll(expected).count() == 0


def _most_tasks(spark, query):
    """The largest number of tasks in any stage that the query ran."""
    tracker = spark.sparkContext.statusTracker()
    jobs_run = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
    return max(tracker.getStageInfo(s).numTasks for job in jobs_run for s in job.stageIds)


def test_one_file_of_messages_is_decoded_by_many_tasks_and_lands_in_one_file(spark, sf001, tmp_path):
    jobs.messages(spark, sf001).coalesce(1).write.parquet(str(tmp_path / "messages"))
    stream = ingest.message_stream(spark, str(tmp_path / "messages"))
    query = ingest.ingest_stream(stream, str(tmp_path / "bronze"), str(tmp_path / "rejects"), str(tmp_path / "ck"))
    query.awaitTermination()
    assert _most_tasks(spark, query) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(list((tmp_path / "bronze").glob("*/*.parquet"))) == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_from_messages_keeps_one_row_per_id(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    totals = jobs.stream_messages_to_gold(spark, data_dir).collect()
    batch = jobs.messages_to_silver(spark, data_dir)
    assert sum(r.total_transactions for r in totals) == batch.count()
    assert {r.transaction_type for r in totals} == {r[0] for r in batch.select("transaction_type").distinct().collect()}


def test_ingest_then_refresh_equals_refresh_of_decoded_messages(spark, sf001, tmp_path):
    from ledgerflow.operators.aggregates import type_totals
    from ledgerflow.plans.scheduled_run import RunTables, ingest_and_refresh
    from ledgerflow.plans.silver import to_silver

    landing = str(tmp_path / "msgs")
    _split_messages(spark, sf001, landing, 2)
    run = RunTables(str(tmp_path / "run"))
    totals = ingest_and_refresh(spark, landing, run)
    accepted, _ = split_decoded(decode_messages(jobs.messages(spark, sf001)))
    expected = type_totals(to_silver(accepted))
    assert totals.exceptAll(expected).count() == 0 and expected.exceptAll(totals).count() == 0
    # A second run with no new files lands nothing and refreshes to the same totals.
    again = ingest_and_refresh(spark, landing, run)
    assert again.exceptAll(expected).count() == 0 and ingest.read_landed_bronze(spark, run.bronze).count() == accepted.count()
