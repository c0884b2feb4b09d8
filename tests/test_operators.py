"""Operator-level checks: synthetic rows, SQL Gold, survivor choice, plans."""

import contextlib
import datetime as dt
import io
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.aggregates import hourly_totals, type_totals
from ledgerflow.operators.cleaning import deduplicate, keep_positive, normalize_timestamp
from ledgerflow.operators.contracts import enforce_schema
from ledgerflow.plans.medallion import gold_sql
from ledgerflow.plans.silver import to_silver
from ledgerflow.sources.messages import decode_messages, encode_messages
from ledgerflow.sources.synthetic import generate_transactions
from ledgerflow import jobs

UUID4 = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")


def test_synthetic_rows_do_not_depend_on_partitioning(spark):
    a = generate_transactions(spark, 5000, partitions=1)
    b = generate_transactions(spark, 5000, partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    rows = a.collect()
    assert all(UUID4.fullmatch(r.transaction_id) for r in rows)
    assert all(1000 <= int(r.account_id[4:]) <= 9999 for r in rows)
    assert all(10.0 <= r.amount <= 5000.0 and round(r.amount, 2) == r.amount for r in rows)
    assert {r.transaction_type for r in rows} == {"DEPOSIT", "WITHDRAWAL", "PAYMENT", "TRANSFER"}
    assert generate_transactions(spark, 100, seed=1).exceptAll(generate_transactions(spark, 100, seed=2)).count() == 100


def test_synthetic_rows_round_trip_as_messages(spark):
    rows = generate_transactions(spark, 2000, partitions=3)
    decoded = decode_messages(encode_messages(rows).withColumnRenamed("value", "payload"))
    five = list(schemas.MESSAGE_FIELDS)
    assert decoded.select(*five).exceptAll(rows.select(*five)).count() == 0
    assert decoded.where(F.col("status") != "accepted").count() == 0


def test_gold_as_sql_equals_dataframe_operators(spark, sf001):
    silver = to_silver(jobs.bronze(spark, sf001))
    for model, frame in (("totals", type_totals(silver)), ("hourly", hourly_totals(silver))):
        via_sql = gold_sql(spark, silver, model)
        assert via_sql.exceptAll(frame).count() == 0 and frame.exceptAll(via_sql).count() == 0


def test_survivor_is_order_and_partition_independent(spark, odd):
    bronze = jobs.bronze(spark, odd)
    a = to_silver(bronze)
    b = to_silver(bronze.repartition(13).orderBy(F.rand(7)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedup_and_filters_on_small_rows(spark):
    # Made-up rows: text timestamps, an invalid first copy and repeated copies.
    df = spark.createDataFrame(
        [
            ("a", "ACC-1", -1.0, "PAYMENT", "2024-01-01T10:00:00"),
            ("a", "ACC-1", 3.0, "PAYMENT", "2024-01-01T10:05:00"),
            ("a", "ACC-1", 3.0, "PAYMENT", "2024-01-01T10:05:00"),
            ("b", "ACC-2", float("nan"), "DEPOSIT", "2024-01-01T11:00:00Z"),
            ("c", "ACC-3", float("inf"), "DEPOSIT", "2024-01-01T11:00:00Z"),
            ("d", "ACC-4", 2.0, "DEPOSIT", "not a time"),
        ],
        "transaction_id string, account_id string, amount double, transaction_type string, timestamp string",
    )
    norm = normalize_timestamp(df)
    assert norm.schema["timestamp"].dataType.typeName() == "timestamp"
    assert norm.where(F.col("timestamp").isNull()).count() == 1
    assert sorted(r.transaction_id for r in keep_positive(norm).collect()) == ["a", "a", "d"]
    assert [(r.transaction_id, r.amount) for r in to_silver(df).collect()] == [("a", 3.0)]
    assert deduplicate(norm).count() == 4


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_filters_reach_the_scan_and_no_python_runs(spark, sf001):
    plan = _plan(jobs.bronze(spark, sf001).transform(to_silver))
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(account_id)" in plan or "IsNotNull(amount)" in plan
    assert "GreaterThan(amount,0.0)" in plan and "LessThan(amount,Infinity)" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") == 1


_IDS = st.sampled_from(["a", "b", "B", "b ", "c"])
_AMOUNTS = st.sampled_from([None, 0.0, -0.0, -5.0, 0.01, 1.005, 2.5, 2.5, 4999.99, 250000.0, float("nan"), float("inf"), float("-inf")])
_TIMES = st.sampled_from([None, *[dt.datetime(2024, 3, d, h, tzinfo=dt.timezone.utc) for d in (1, 2) for h in (0, 23)]])
_ROWS = st.tuples(
    _IDS,
    st.sampled_from([None, "ACC-1001", "acc-1001", " ACC-1001"]),
    _AMOUNTS,
    st.sampled_from([None, "DEPOSIT", "payment", "TRANSFER "]),
    _TIMES,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_ROWS, max_size=40))
def test_silver_matches_brute_force(spark, rows):
    full = [(*r, None, i, dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc)) for i, r in enumerate(rows)]
    got = {r.transaction_id: tuple(r) for r in to_silver(spark.createDataFrame(full, schemas.BRONZE)).collect()}
    best = {}
    for tid, acc, amount, typ, t in rows:
        if None in (acc, amount, typ, t) or not math.isfinite(amount) or amount <= 0:
            continue
        key = (t, amount, acc, typ)
        if tid not in best or key < best[tid]:
            best[tid] = key
    assert set(got) == set(best)
    for tid, (t, amount, acc, typ) in best.items():
        _, g_acc, g_amount, g_typ, g_t = got[tid]
        assert (g_acc, g_amount, g_typ, g_t.replace(tzinfo=dt.timezone.utc)) == (acc, amount, typ, t)


def test_enforce_schema_routes_rows(spark):
    # Made-up rows: one complete, one missing two required fields, one missing only optional data.
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("a", "ACC-1", 0.0, "DEPOSIT", t, None, 1, t),
        ("b", None, None, "DEPOSIT", t, "{}", 2, t),
        ("c", "ACC-1", float("nan"), "x", t, None, 3, t),
    ]
    accepted, rejected = enforce_schema(spark.createDataFrame(rows, schemas.BRONZE))
    assert sorted(r.transaction_id for r in accepted.collect()) == ["a", "c"]
    assert [(r.transaction_id, r.violations) for r in rejected.collect()] == [("b", ["account_id", "amount"])]
    assert set(accepted.columns) == set(schemas.BRONZE_COLUMNS)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(moments=st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 1, 1)), min_size=20, max_size=50))
def test_utc_time_helpers_match_python(spark, moments):
    from ledgerflow.functions.timecols import iso_utc_text, lag_seconds, utc_date, utc_hour_start

    utc = [m.replace(tzinfo=dt.timezone.utc) for m in moments]
    df = spark.createDataFrame([(i, m) for i, m in enumerate(utc)], "i int, t timestamp")
    got = df.select(
        "i",
        F.unix_micros(utc_hour_start("t")).alias("h"),
        utc_date("t").alias("d"),
        iso_utc_text("t").alias("s"),
        lag_seconds(F.col("t"), F.lit(dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))).alias("lag"),
    ).collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for r in got:
        m = utc[r.i]
        hour = m.replace(minute=0, second=0, microsecond=0)
        assert r.h == (hour - epoch) // dt.timedelta(microseconds=1)
        assert r.d == m.date()
        assert r.s == m.strftime("%Y-%m-%dT%H:%M:%S.%f")
        assert abs(r.lag - (m - dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) < 1e-6
