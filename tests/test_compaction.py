"""Compacting landed Bronze on small made-up messages, with stops, replays and batches that land meanwhile."""

import json
from collections import Counter

import pytest

from ledgerflow import schemas
from ledgerflow.streaming import compaction, ingest
from tests.test_incremental import ts


def deliver(spark, folder, first, n):
    """Add one file of messages; some are copies and one can't be decoded."""
    body = {"account_id": "ACC-1001", "amount": 5.5, "transaction_type": "FEE", "timestamp": "2024-01-01T10:00:00"}
    rows = [(i, ts(2024, 1, 1 + i % 3), json.dumps({"transaction_id": f"t{i}", **body}), 1) for i in range(first, first + n)]
    rows += [rows[0], (first + 900, ts(2024, 1, 1), "not a message", 1)]
    spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def land(store, folder):
    store.ingest(ingest.message_stream(store.spark, folder, max_files_per_batch=1)).awaitTermination()


def rows_of(store):
    return Counter(map(tuple, store.read().collect()))


def test_compaction_keeps_every_row_and_bounds_the_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "FILE_ROWS", 10)
    folder, store = str(tmp_path / "messages"), compaction.BronzeStore(spark, str(tmp_path / "store"))
    for k in range(4):
        deliver(spark, folder, 100 * k, 12)
    land(store, folder)
    landed = rows_of(store)
    assert sum(landed.values()) == 4 * 13

    # A stop before Spark marks the copy as complete leaves readers with the batches.
    with monkeypatch.context() as patched:

        def half(df, target):
            df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(target)
            raise InterruptedError

        patched.setattr(compaction, "write_table", half)
        with pytest.raises(InterruptedError):
            store.compact()
    assert rows_of(store) == landed

    store.compact()
    assert rows_of(store) == landed
    assert store.remove_replaced() == []
    assert rows_of(store) == landed
    assert [p.name for p in (tmp_path / "store/bronze").glob("batch_id=*")] == []
    assert max(r.files for r in compaction.files_by_date(store.read()).collect()) <= 3

    # Ingest goes on where it was, and a replayed micro-batch isn't read twice.
    deliver(spark, folder, 5000, 3)
    land(store, folder)
    assert sum(rows_of(store).values()) == 4 * 13 + 4
    store.read().limit(5).write.parquet(f"{store.bronze}/batch_id=2")
    assert sum(rows_of(store).values()) == 4 * 13 + 4

    everything = rows_of(store)
    later = compaction.BronzeStore(spark, store.root)
    later.compact()
    assert rows_of(later) == everything
    # What other runs wrote is listed, not deleted.
    left = later.remove_replaced()
    assert len(left) == 3 and all(f.startswith(store.bronze) for f in left)
    assert rows_of(later) == everything
    later.compact()
    assert rows_of(later) == everything


def test_nothing_landed_yet(spark, tmp_path):
    store = compaction.BronzeStore(spark, str(tmp_path / "store"))
    store.compact()
    assert store.read().count() == 0 and store.read().columns == list(schemas.BRONZE_COLUMNS)
    (tmp_path / "messages").mkdir()
    land(store, str(tmp_path / "messages"))
    assert store.read().count() == 0
    assert ingest.read_rejects(spark, f"{store.root}/rejects").count() == 0
