"""Incremental merge and backfill on small hand-made Bronze batches."""

import datetime as dt
import math
import uuid
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import backfill, incremental, maintenance, medallion
from ledgerflow.plans.medallion import MedallionTables


def ts(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def row(tid, acc, amount, typ, t, mid):
    return (tid, acc, amount, typ, t, None, mid, t + dt.timedelta(seconds=1) if t else ts(2024, 1, 9))


# Made-up Bronze rows covering window edges, invalid copies and conflicts.
HISTORY = [
    row("t01", "ACC-1001", 100.00, "DEPOSIT", ts(2024, 1, 1, 10), 1),
    row("t01", "ACC-1001", 100.00, "DEPOSIT", ts(2024, 1, 1, 10), 1),
    row("t02", "ACC-1002", 50.25, "DEPOSIT", ts(2024, 1, 1, 10, 59, 59, 999999), 2),
    row("t03", "ACC-1001", 25.50, "DEPOSIT", ts(2024, 1, 1, 11), 3),
    row("t04", "ACC-1003", 0.00, "PAYMENT", ts(2024, 1, 1, 10, 10), 4),
    row("t05", "ACC-1003", -20.00, "PAYMENT", ts(2024, 1, 1, 10, 15), 5),
    row("t05", "ACC-1003", 20.00, "PAYMENT", ts(2024, 1, 1, 10, 20), 6),
    row("t06", "ACC-1004", 70.00, "TRANSFER", ts(2024, 1, 1, 23, 30), 7),
    row("t06", "ACC-1004", 75.00, "TRANSFER", ts(2024, 1, 2, 0, 30), 8),
    row("t07", "ACC-1005", 0.10, "WITHDRAWAL", ts(2024, 1, 2, 9, 5), 9),
    row("t08", "ACC-1005", 0.20, "WITHDRAWAL", ts(2024, 1, 2, 9, 10), 10),
    row("t09", "ACC-1006", 10.00, "REFUND", ts(2024, 1, 2, 9, 15), 11),
    row("t10", "ACC-1007", None, "PAYMENT", ts(2024, 1, 2, 9, 20), 12),
    row("t11", "ACC-1008", 5.00, "PAYMENT", None, 13),
    row("t12", "ACC-1009", float("nan"), "PAYMENT", ts(2024, 1, 2, 9, 25), 14),
    row("t14", "ACC-1010", 8.00, "FEE", ts(2024, 1, 5, 10), 15),
    row("t15", "ACC-1011", 9.00, "DEPOSIT", ts(2024, 1, 3, 8), 16),
    row("t16", "ACC-1012", 7.00, "DEPOSIT", ts(2024, 1, 1, 7), 17),
    row("T01", "acc-1001 ", 1.00, "payment", ts(2024, 1, 1, 10, 5), 18),
]

# A later batch: redeliveries, an earlier copy moving t06 to the previous day,
# an invalid copy, a losing copy, a new id, and t14 moving off its only day.
ARRIVALS = [
    row("t03", "ACC-1001", 25.50, "DEPOSIT", ts(2024, 1, 1, 11), 3),
    row("t06", "ACC-1004", 60.00, "TRANSFER", ts(2023, 12, 31, 22), 19),
    row("t07", "ACC-1005", -1.00, "WITHDRAWAL", ts(2024, 1, 1, 9), 20),
    row("t02", "ACC-1002", 50.25, "DEPOSIT", ts(2024, 1, 1, 12), 21),
    row("t13", "ACC-1013", 5.00, "DEPOSIT", ts(2024, 1, 3, 12), 22),
    row("t14", "ACC-1010", 8.00, "FEE", ts(2024, 1, 4, 10), 23),
    row("t15", "ACC-1011", 9.00, "DEPOSIT", ts(2024, 1, 1, 6), 24),
    row("t16", "ACC-1012", 7.00, "DEPOSIT", ts(2023, 12, 30, 7), 25),
]


def brute_silver(rows):
    best = {}
    for r in rows:
        tid, acc, amount, typ, t = r[:5]
        if None in (tid, acc, amount, typ, t) or not math.isfinite(amount) or amount <= 0:
            continue
        key = (t, amount, acc, typ)
        if tid not in best or key < best[tid][0]:
            best[tid] = (key, (tid, acc, amount, typ, t))
    return {tid: v[1] for tid, v in best.items()}


def brute_hourly(silver):
    out = Counter()
    amounts = Counter()
    for tid, acc, amount, typ, t in silver.values():
        h = t.replace(minute=0, second=0, microsecond=0)
        out[(typ, h)] += 1
        amounts[(typ, h)] += amount
    return {k: (out[k], round(amounts[k], 6)) for k in out}


def as_silver(df):
    got = {}
    for r in df.collect():
        assert r.transaction_id not in got, f"duplicate id {r.transaction_id}"
        got[r.transaction_id] = (r.transaction_id, r.account_id, r.amount, r.transaction_type, r.timestamp.replace(tzinfo=dt.timezone.utc))
    return got


def as_hourly(df):
    return {
        (r.transaction_type, r.hour_window.replace(tzinfo=dt.timezone.utc)): (r.total_transactions, round(r.total_amount, 6))
        for r in df.collect()
    }


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.BRONZE)


def tables_in(tmp_path):
    return MedallionTables(str(tmp_path / uuid.uuid4().hex[:8]))


def test_full_refresh_on_edge_cases(spark, tmp_path):
    tables = tables_in(tmp_path)
    totals = medallion.refresh(spark, frame(spark, HISTORY), tables)
    expected = brute_silver(HISTORY)
    assert as_silver(medallion.read_silver(spark, tables)) == expected
    assert "t06" in expected and expected["t06"][2] == 70.0
    assert as_hourly(medallion.read_gold_hourly(spark, tables)) == brute_hourly(expected)
    got = {r.transaction_type: (r.total_transactions, round(r.total_amount, 6)) for r in totals.collect()}
    assert got["DEPOSIT"] == (5, 191.75) and got["WITHDRAWAL"] == (2, 0.3) and got["payment"] == (1, 1.0)


def test_empty_bronze_gives_empty_tables(spark, tmp_path):
    tables = tables_in(tmp_path)
    assert medallion.refresh(spark, frame(spark, []), tables).count() == 0
    assert medallion.read_silver(spark, tables).count() == 0
    assert medallion.read_gold_hourly(spark, tables).count() == 0


def _merged(spark, tables):
    silver = as_silver(medallion.read_silver(spark, tables))
    hourly = as_hourly(medallion.read_gold_hourly(spark, tables))
    totals = {r.transaction_type: (r.total_transactions, round(r.total_amount, 6)) for r in medallion.read_gold_totals(spark, tables).collect()}
    return silver, hourly, totals


def test_merge_equals_full_refresh_and_is_replay_safe(spark, tmp_path):
    tables = tables_in(tmp_path)
    medallion.refresh(spark, frame(spark, HISTORY), tables)
    incremental.merge_batch(spark, frame(spark, ARRIVALS), tables, 0)
    expected = brute_silver(HISTORY + ARRIVALS)
    silver, hourly, totals = _merged(spark, tables)
    assert silver == expected
    assert hourly == brute_hourly(expected)
    roll = Counter()
    for (typ, _), (n, _) in hourly.items():
        roll[typ] += n
    assert {t: v[0] for t, v in totals.items()} == dict(roll)
    # The day t14 left holds nothing now, in Silver or Gold.
    dates = {r[0] for r in medallion.read_silver(spark, tables, with_partition=True).select("event_date").collect()}
    assert dt.date(2024, 1, 5) not in dates
    audit = {(r.transaction_id, r.change) for r in incremental.read_changes(spark, tables).collect()}
    assert ("t06", "replaced") in audit and ("t13", "new") in audit and ("t14", "replaced") in audit
    assert not any(tid in ("t02", "t03", "t07") for tid, _ in audit)
    # Replaying the same batch changes nothing, and the audit keeps its record.
    incremental.merge_batch(spark, frame(spark, ARRIVALS), tables, 0)
    assert _merged(spark, tables) == (silver, hourly, totals)
    assert {(r.transaction_id, r.change) for r in incremental.read_changes(spark, tables).collect()} == audit


def test_stream_merge_processes_each_file_once(spark, tmp_path):
    tables = tables_in(tmp_path)
    landing = str(tmp_path / "landing")
    frame(spark, HISTORY).write.parquet(f"{landing}/history.parquet")
    medallion.refresh(spark, spark.read.parquet(f"{landing}/history.parquet"), tables)
    frame(spark, ARRIVALS).coalesce(1).write.parquet(f"{landing}/batch1")
    checkpoint = str(tmp_path / "ck")
    incremental.refresh_incremental(spark, f"{landing}/batch1", tables, checkpoint)
    first = _merged(spark, tables)
    assert first[0] == brute_silver(HISTORY + ARRIVALS)
    incremental.refresh_incremental(spark, f"{landing}/batch1", tables, checkpoint)
    assert _merged(spark, tables) == first


def test_backfill_rebuilds_range_without_duplicates(spark, tmp_path):
    tables = tables_in(tmp_path)
    medallion.refresh(spark, frame(spark, HISTORY), tables)
    start, end = dt.date(2023, 12, 31), dt.date(2024, 1, 1)
    bronze = frame(spark, HISTORY + ARRIVALS)
    backfill.backfill(spark, bronze, tables, start, end)
    truth = brute_silver(HISTORY + ARRIVALS)
    silver = as_silver(medallion.read_silver(spark, tables))
    in_range = {k: v for k, v in silver.items() if start <= v[4].date() <= end}
    assert in_range == {k: v for k, v in truth.items() if start <= v[4].date() <= end}
    assert "t15" in in_range and silver["t15"][4].date() == dt.date(2024, 1, 1)
    assert silver["t16"] == truth["t16"] and silver["t16"][4].date() == dt.date(2023, 12, 30)
    hourly = as_hourly(medallion.read_gold_hourly(spark, tables))
    range_hourly = {k: v for k, v in hourly.items() if start <= k[1].date() <= end}
    assert range_hourly == brute_hourly(in_range)
    assert as_hourly(medallion.read_gold_hourly(spark, tables).where(F.col("hour_window") >= ts(2024, 1, 3))) == brute_hourly(
        {k: v for k, v in silver.items() if v[4] >= ts(2024, 1, 3)}
    )
    before = _merged(spark, tables)
    backfill.backfill(spark, bronze, tables, start, end)
    assert _merged(spark, tables) == before


_IDS = st.sampled_from(["i1", "i2", "i3", "i4", "i5", "i6"])
_AMOUNTS = st.sampled_from([None, 0.0, -3.0, 1.0, 2.5, 2.5, 7.25, float("nan")])
_TIMES = st.sampled_from([None, ts(2024, 1, 1, 23, 30), ts(2024, 1, 2, 0, 30), ts(2024, 1, 2, 9), ts(2024, 1, 3, 12)])
_ROW = st.tuples(_IDS, st.sampled_from(["ACC-1", "ACC-2", None]), _AMOUNTS, st.sampled_from(["DEPOSIT", "FEE"]), _TIMES)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=st.lists(_ROW, min_size=1, max_size=12), new=st.lists(_ROW, max_size=8), repeats=st.integers(0, 3))
def test_merge_equals_refresh_of_union(spark, tmp_path_factory, history, new, repeats):
    hist = [row(*r, i) for i, r in enumerate(history)]
    batch = [row(*r, 100 + i) for i, r in enumerate(new)] + hist[:repeats]
    tables = MedallionTables(str(tmp_path_factory.mktemp("merge")))
    medallion.refresh(spark, frame(spark, hist), tables)
    incremental.merge_batch(spark, frame(spark, batch), tables, 0)
    expected = brute_silver(hist + batch)
    merged = _merged(spark, tables)
    assert merged[0] == expected
    assert merged[1] == brute_hourly(expected)
    incremental.merge_batch(spark, frame(spark, batch), tables, 0)
    assert _merged(spark, tables) == merged


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    stale=st.lists(_ROW, min_size=1, max_size=10),
    later=st.lists(_ROW, max_size=8),
    first_day=st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]),
    days=st.integers(0, 1),
)
def test_backfill_property(spark, tmp_path_factory, stale, later, first_day, days):
    old = [row(*r, i) for i, r in enumerate(stale)]
    full = old + [row(*r, 100 + i) for i, r in enumerate(later)]
    tables = MedallionTables(str(tmp_path_factory.mktemp("backfill")))
    medallion.refresh(spark, frame(spark, old), tables)
    start, end = first_day, first_day + dt.timedelta(days=days)
    backfill.backfill(spark, frame(spark, full), tables, start, end)
    truth = brute_silver(full)
    silver = as_silver(medallion.read_silver(spark, tables))
    assert {k: v for k, v in silver.items() if start <= v[4].date() <= end} == {
        k: v for k, v in truth.items() if start <= v[4].date() <= end
    }
    assert as_hourly(medallion.read_gold_hourly(spark, tables)) == brute_hourly(silver)
    before = _merged(spark, tables)
    backfill.backfill(spark, frame(spark, full), tables, start, end)
    assert _merged(spark, tables) == before


def test_first_merge_into_tables_that_do_not_exist(spark, tmp_path):
    tables = tables_in(tmp_path)
    assert medallion.read_silver(spark, tables).count() == 0
    incremental.merge_batch(spark, frame(spark, HISTORY), tables, 0)
    expected = brute_silver(HISTORY)
    silver, hourly, _ = _merged(spark, tables)
    assert silver == expected and hourly == brute_hourly(expected)


@pytest.mark.parametrize("stop_at", range(1, 9))
def test_merge_that_stops_at_any_write_is_repaired_by_its_replay(spark, tmp_path, monkeypatch, stop_at):
    tables = tables_in(tmp_path)
    medallion.refresh(spark, frame(spark, HISTORY), tables)
    writes = 0

    def failing(write):
        def run(*args, **kwargs):
            nonlocal writes
            writes += 1
            if writes == stop_at:
                raise OSError("made-up failure")
            return write(*args, **kwargs)

        return run

    with monkeypatch.context() as patch:
        for module in (incremental, maintenance, medallion):
            patch.setattr(module, "write_table", failing(module.write_table))
        with pytest.raises(OSError, match="made-up"):
            incremental.merge_batch(spark, frame(spark, ARRIVALS), tables, 0)
    incremental.merge_batch(spark, frame(spark, ARRIVALS), tables, 0)
    expected = brute_silver(HISTORY + ARRIVALS)
    silver, hourly, _ = _merged(spark, tables)
    assert silver == expected and hourly == brute_hourly(expected)


def test_merge_reads_whole_rows_only_from_the_dates_that_hold_its_ids(spark, tmp_path):
    tables = tables_in(tmp_path)
    medallion.refresh(spark, frame(spark, HISTORY), tables)
    silver = medallion.read_silver(spark, tables, with_partition=True)
    current = incremental.current_survivors(silver, frame(spark, [HISTORY[7], HISTORY[-3]]))
    assert {r.transaction_id for r in current.collect()} == {"t06", "t15"}
    scan = next(line for line in current._jdf.queryExecution().toString().splitlines() if "PartitionFilters" in line)
    assert "2024-01-01" in scan and "2024-01-03" in scan and "2024-01-02" not in scan


def test_batch_without_changes_leaves_an_empty_audit(spark, tmp_path):
    tables = tables_in(tmp_path)
    medallion.refresh(spark, frame(spark, HISTORY), tables)
    incremental.merge_batch(spark, frame(spark, HISTORY), tables, 0)
    assert incremental.read_changes(spark, tables).count() == 0


def test_very_large_and_very_small_amounts_count(spark, tmp_path):
    tables = tables_in(tmp_path)
    amounts = [1e33, 1e-7, 2e-7, 12.34]
    rows = [row(f"a{i}", "ACC-1", a, kind, ts(2024, 1, 1), i) for i, (a, kind) in enumerate(zip(amounts, "BSSS"))]
    medallion.refresh(spark, frame(spark, rows), tables)
    for table in (medallion.read_gold_hourly(spark, tables), medallion.read_gold_totals(spark, tables)):
        totals = {r.transaction_type: r.total_amount for r in table.collect()}
        assert totals["B"] == 1e33 and totals["S"] == pytest.approx(12.3400003, abs=1e-12)
