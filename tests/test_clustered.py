"""Silver clustered by transaction id: the same tables as without, and merges that don't shuffle it."""

import datetime as dt

import pytest
from ledgerflow.plans import backfill, incremental, medallion
from ledgerflow.plans.medallion import MedallionTables
from tests.test_incremental import ARRIVALS, HISTORY, as_hourly, as_silver, brute_hourly, brute_silver, frame


@pytest.fixture
def tables(tmp_path):
    return MedallionTables(str(tmp_path / "it's a table"), silver_buckets=3)


def content(spark, tables):
    return as_silver(medallion.read_silver(spark, tables)), as_hourly(medallion.read_gold_hourly(spark, tables))


def test_merge_moves_survivors_and_empties_dates(spark, tables):
    medallion.refresh(spark, frame(spark, HISTORY), tables)
    expected = brute_silver(HISTORY + ARRIVALS)
    for _ in range(2):  # the second merge is a replay
        incremental.merge_batch(spark, frame(spark, ARRIVALS), tables, 0)
        assert content(spark, tables) == (expected, brute_hourly(expected))
    days = {r[0] for r in medallion.read_silver(spark, tables, with_partition=True).select("event_date").collect()}
    assert days == {row[4].date() for row in expected.values()}


def test_first_merge_and_later_full_refresh(spark, tables):
    assert medallion.read_silver(spark, tables).count() == 0
    incremental.merge_batch(spark, frame(spark, HISTORY), tables, 0)
    assert content(spark, tables)[0] == brute_silver(HISTORY)
    medallion.refresh(spark, frame(spark, ARRIVALS), tables)
    assert content(spark, tables)[0] == brute_silver(ARRIVALS)
    medallion.refresh(spark, frame(spark, []), tables)
    assert content(spark, tables) == ({}, {})


def test_backfill(spark, tables):
    medallion.refresh(spark, frame(spark, HISTORY), tables)
    first, last = dt.date(2023, 12, 30), dt.date(2024, 1, 5)
    backfill.backfill(spark, frame(spark, HISTORY + ARRIVALS), tables, first, last)
    expected = brute_silver(HISTORY + ARRIVALS)
    assert content(spark, tables) == (expected, brute_hourly(expected))


def test_survivors_are_found_without_shuffling_silver(spark, tables, monkeypatch):
    medallion.refresh(spark, frame(spark, HISTORY), tables)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for a batch too large to broadcast
    try:
        looked_up = []
        real = incremental.collect_dates
        monkeypatch.setattr(incremental, "collect_dates", lambda df: looked_up.append(df) or real(df))
        silver = medallion.read_silver(spark, tables, with_partition=True)
        found = incremental.current_survivors(silver, frame(spark, ARRIVALS))
        for joined in (found, looked_up[0]):
            plan = joined._jdf.queryExecution().sparkPlan().toString()
            executed = joined._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Bucketed: true" in executed
            assert executed.count("Exchange") == 1  # the batch's ids
    finally:
        spark.conf.set(threshold, before)
