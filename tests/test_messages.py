import datetime as dt
import hashlib
import hmac
import json
import math
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.operators import delivery
from ledgerflow.operators.privacy import keyed_token, redact_shape
from ledgerflow.sources.messages import decode_messages
from tests.plain_decoder import decode

VALID = {
    "transaction_id": "m1",
    "account_id": "ACC-1001",
    "amount": 1234.56,
    "transaction_type": "DEPOSIT",
    "timestamp": "2024-01-01T10:00:00.123456",
}


def _with(**changes):
    body = dict(VALID)
    for k, v in changes.items():
        if v is _DROP:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


_DROP = object()

# Payloads made up for the test: one valid message and single-change variants.
CASES = [
    (json.dumps(VALID), None),
    (_with(amount=20), None),
    (_with(amount=-5.0), None),
    (_with(timestamp="2024-01-01T10:00:00"), None),
    (_with(timestamp="2024-01-01T10:00:00+02:00"), None),
    (_with(timestamp="2024-01-01T10:00:00.5Z"), None),
    (_with(extra="ignored"), None),
    (_with(extra={"nested": [1, {"a": 2}]}), None),
    (_with(account_id=_DROP), "missing_field"),
    (_with(account_id=None), "missing_field"),
    (_with(amount="12.5"), "wrong_type"),
    (_with(amount="NaN"), "wrong_type"),
    (_with(amount=True), "wrong_type"),
    (_with(transaction_id=17), "wrong_type"),
    (_with(timestamp="junk"), "bad_timestamp"),
    (_with(timestamp="2024"), "bad_timestamp"),
    (_with(timestamp="10:00:00"), "bad_timestamp"),
    (_with(timestamp="2024-02-30T10:00:00"), "bad_timestamp"),
    (_with(timestamp="2024-13-45T25:61:00"), "bad_timestamp"),
    (_with(timestamp="2024-01-01T10:00:00.1234567"), "bad_timestamp"),
    (_with(timestamp="2024-01-01 10:00:00"), "bad_timestamp"),
    (json.dumps(VALID)[:40], "malformed"),
    ("", "malformed"),
    (json.dumps(VALID).replace('"', "'"), "malformed"),
    ("[" + json.dumps(VALID) + "]", "malformed"),
    (json.dumps(VALID).replace("1234.56", "NaN"), "malformed"),
    (json.dumps(VALID).replace("1234.56", "Infinity"), "malformed"),
    (json.dumps(VALID) + " x", "malformed"),
    (json.dumps(VALID) + json.dumps(VALID), "malformed"),
    (json.dumps(VALID) + "]", "malformed"),
    (json.dumps(VALID) + '"}', "malformed"),
    (json.dumps(VALID)[:-1] + ', "amount": 1}', "malformed"),
    ("\x00\x01garbage", "malformed"),
    ("  " + json.dumps(VALID) + "\n", None),
    (_with(extra=[[[[[[[[[[{"a": [1, {"b": "}]"}]}]]]]]]]]]]), None),
    (_with(extra=[[[[[[[[[[1]]]]]]]]]]) + "]", "malformed"),
    (_with(extra=[[[[[[[[[[1]]]]]]]]]]) + "{}", "malformed"),
    (_with(account_id="ACC-1001\t"), None),
    (_with(account_id="Zürich-ü"), None),
]


def test_decode_cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(CASES)], "message_id long, payload string")
    got = {r.message_id: r for r in decode_messages(df).collect()}
    for i, (payload, reason) in enumerate(CASES):
        r = got[i]
        assert r.reason == reason, (payload, r.reason)
        assert (r.status == "accepted") == (reason is None)
        if reason is None:
            assert decode(payload)[0] is None, payload
        else:
            assert r.transaction_id is None and r.amount is None and r.timestamp is None


def test_decode_keeps_microseconds_and_zones(spark):
    df = spark.createDataFrame([(1, _with(timestamp="2024-01-01T10:00:00.123456+02:00"))], "message_id long, payload string")
    r = decode_messages(df).select(F.unix_micros("timestamp").alias("us"), "amount").first()
    assert r.us == int(dt.datetime(2024, 1, 1, 8, 0, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 123456
    assert r.amount == 1234.56


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_matches_plain_python_on_message_log(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = pq.read_table(os.path.join(data_dir, "bank_messages.parquet")).to_pylist()
    got = jobs.message_decode(spark, data_dir).select(
        "message_id", "delivery_attempt", "status", "reason", "transaction_id", "account_id", "amount",
        "transaction_type", F.unix_micros("timestamp").alias("us"),
    ).collect()
    assert len(got) == len(table)
    expected = Counter()
    for row in table:
        reason, fields = decode(row["payload"])
        if fields:
            ts = fields["timestamp"]
            us = int((ts - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000 + ts.microsecond
            key = (row["message_id"], row["delivery_attempt"], "accepted", None, fields["transaction_id"],
                   fields["account_id"], fields["amount"], fields["transaction_type"], us)
        else:
            key = (row["message_id"], row["delivery_attempt"], "rejected", reason, None, None, None, None, None)
        expected[key] += 1
    assert Counter(tuple(r) for r in got) == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reject_summary_and_extra_fields(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = pq.read_table(os.path.join(data_dir, "bank_messages.parquet")).to_pylist()
    deliveries, ids = Counter(), defaultdict(set)
    field_rows, field_ids = Counter(), defaultdict(set)
    for row in table:
        reason, _ = decode(row["payload"])
        if reason:
            deliveries[reason] += 1
            ids[reason].add(row["message_id"])
        if reason != "malformed":
            for k in json.loads(row["payload"]):
                if k not in VALID:
                    field_rows[k] += 1
                    field_ids[k].add(row["message_id"])
    got = {r.reason: (r.deliveries, r.messages) for r in jobs.message_reject_summary(spark, data_dir).collect()}
    assert got == {k: (deliveries[k], len(ids[k])) for k in deliveries}
    got = {r.field_name: (r.rows, r.messages) for r in jobs.extra_field_report(spark, data_dir).collect()}
    assert got == {k: (field_rows[k], len(field_ids[k])) for k in field_rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_redelivery_report(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = pq.read_table(os.path.join(data_dir, "bank_messages.parquet")).to_pylist()
    rows, attempts, payloads = Counter(), defaultdict(int), defaultdict(set)
    by_payload = defaultdict(set)
    for r in table:
        rows[r["message_id"]] += 1
        attempts[r["message_id"]] = max(attempts[r["message_id"]], r["delivery_attempt"])
        payloads[r["message_id"]].add(r["payload"])
        by_payload[r["payload"]].add(r["message_id"])
    expected = {}
    for m in rows:
        others = set().union(*(by_payload[p] for p in payloads[m])) - {m}
        if rows[m] > 1 or others:
            expected[m] = (rows[m], attempts[m], len(others))
    got = {r.message_id: (r.deliveries, r.max_attempt, r.other_ids) for r in jobs.message_redelivery_report(spark, data_dir).collect()}
    assert got == expected


def test_redelivery_report_with_several_payloads_per_id(spark):
    # Made-up deliveries: message 1 carries two bodies, each shared with another id.
    rows = [(1, "a", 1), (1, "b", 2), (2, "a", 1), (3, "b", 1), (3, "b", 1), (4, "c", 1)]
    df = spark.createDataFrame(rows, "message_id long, payload string, delivery_attempt int").withColumn(
        "publish_time", F.current_timestamp()
    )
    got = {r.message_id: (r.deliveries, r.max_attempt, r.other_ids) for r in delivery.redeliveries(df).collect()}
    assert got == {1: (2, 2, 2), 2: (1, 1, 1), 3: (2, 1, 1)}

    # Ids 1 to 3 send the same two payloads, 4 shares one of them, 5 sends no payload twice.
    rows = [(i, p, 1) for i in (1, 2, 3) for p in ("", "x")] + [(4, "", 1), (4, "y", 1), (5, None, 1), (5, None, 2)]
    df = spark.createDataFrame(rows, "message_id long, payload string, delivery_attempt int")
    got = {r.message_id: (r.deliveries, r.other_ids) for r in delivery.redeliveries(df).collect()}
    assert got == {1: (2, 3), 2: (2, 3), 3: (2, 3), 4: (2, 3), 5: (2, 0)}


@pytest.mark.parametrize("crowded", [0, 3, 12, delivery.CROWDED_SETS])
def test_redelivery_report_with_crowded_payloads(spark, monkeypatch, crowded):
    # Made-up deliveries: most ids send one of two common bodies besides bodies that few others send.
    monkeypatch.setattr(delivery, "CROWDED_SETS", crowded)
    rng = random.Random(11)
    bodies = {i: {rng.choice("AAAB"), *(f"p{rng.randrange(40)}" for _ in range(rng.randrange(4)))} for i in range(60)}
    bodies |= {60 + i: {f"p{rng.randrange(40)}", f"p{rng.randrange(40)}"} for i in range(20)} | {90: {"A", "B"}, 91: {"own"}}
    df = spark.createDataFrame([(i, p, 1) for i, own in bodies.items() for p in own], "message_id long, payload string, delivery_attempt int")
    got = {r.message_id: (r.deliveries, r.other_ids) for r in delivery.redeliveries(df).collect()}
    others = {i: sum(not own.isdisjoint(b) for b in bodies.values()) - 1 for i, own in bodies.items()}
    assert got == {i: (len(own), others[i]) for i, own in bodies.items() if len(own) > 1 or others[i]}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_encode_round_trips_through_decode(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bronze = jobs.bronze(spark, data_dir)
    encoded = jobs.message_encode(spark, data_dir)
    eligible = bronze.filter(
        F.col("transaction_id").isNotNull() & F.col("account_id").isNotNull() & F.col("amount").isNotNull()
        & F.col("transaction_type").isNotNull() & F.col("timestamp").isNotNull()
        & ~F.isnan("amount") & (F.abs("amount") < float("inf"))
    )
    decoded = decode_messages(encoded.withColumnRenamed("value", "payload"))
    assert decoded.filter(F.col("status") != "accepted").count() == 0
    five = ["transaction_id", "account_id", "amount", "transaction_type", "timestamp"]
    left = eligible.select("message_id", *five)
    right = decoded.select("message_id", *five)
    assert left.count() == right.count()
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
    sample = encoded.first().value
    assert set(json.loads(sample)) == set(five)
    assert len(json.loads(sample)["timestamp"]) == 26


def test_pseudonyms_are_keyed_hmac(spark):
    # Made-up account ids, including odd spacing and case; the secrets are
    # made-up check keys, not real credentials.
    ids = ["ACC-1001", "acc-1001", " ACC-1001", "ACC-2718\t", None, "ÄCC-1"]
    df = spark.createDataFrame([(i,) for i in ids], "account_id string")
    got = [r.t for r in df.select(keyed_token("account_id", "test-secret-1").alias("t")).collect()]
    for i, t in zip(ids, got):
        if i is None:
            assert t is None
        else:
            assert t == hmac.new(b"test-secret-1", i.encode(), hashlib.sha256).hexdigest()
    other = [r.t for r in df.select(keyed_token("account_id", "another").alias("t")).collect()]
    assert all(a != b for a, b in zip(got, other) if a)
    masked = [r.m for r in df.select(redact_shape("account_id").alias("m")).collect()]
    assert masked == ["XXX-nnnn", "xxx-nnnn", " XXX-nnnn", "XXX-nnnn\t", None, "ÄXX-n"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pseudonymise_job(spark, request, folder):
    # With no secret configured the job uses the made-up check key.
    data_dir = request.getfixturevalue(folder)
    rows = jobs.pseudonymise_accounts(spark, data_dir).collect()
    src = {(r.transaction_id, r.message_id): r.account_id for r in jobs.bronze(spark, data_dir).collect()}
    for r in rows:
        acc = src[(r.transaction_id, r.message_id)]
        if acc is None:
            assert r.account_token is None
        else:
            assert r.account_token == hmac.new(b"test-secret-1", acc.encode(), hashlib.sha256).hexdigest()


def _rank_ok(values, q, got, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo_rank = values.index(got) + 1
    hi_rank = n - values[::-1].index(got)
    if n < 100:
        return lo_rank <= target <= hi_rank
    return lo_rank - slack * n <= target <= hi_rank + slack * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_amount_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.bronze(spark, data_dir).collect()
    seen, groups = set(), defaultdict(list)
    for r in rows:
        ok = (r.transaction_id and r.account_id and r.transaction_type and r.timestamp is not None
              and r.amount is not None and math.isfinite(r.amount) and r.amount > 0)
        if ok and r.message_id not in seen:
            seen.add(r.message_id)
            groups[r.transaction_type].append(r.amount)
    got = {r.transaction_type: r for r in jobs.amount_quantiles_by_type(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for t, vals in groups.items():
        assert got[t].n == len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, getattr(got[t], name), 0.01), (t, q)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_publish_lag_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.bronze(spark, data_dir).select(
        "message_id", F.unix_micros("timestamp").alias("t"), F.unix_micros("publish_time").alias("p")
    ).collect()
    seen, groups = set(), defaultdict(list)
    for r in rows:
        if r.t is not None and r.message_id not in seen:
            seen.add(r.message_id)
            day = dt.date(1970, 1, 1) + dt.timedelta(days=r.t // 86_400_000_000)
            groups[day].append((r.p - r.t) / 1e6)
    got = {r.event_date: r for r in jobs.publish_lag_quantiles_approx(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for d, vals in groups.items():
        assert got[d].n == len(vals)
        assert _rank_ok(vals, 0.5, got[d].p50_lag_seconds, 0.01)
        assert _rank_ok(vals, 0.99, got[d].p99_lag_seconds, 0.01)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_accounts_within_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.bronze(spark, data_dir).collect()
    exact = defaultdict(set)
    for r in rows:
        ok = (r.transaction_id and r.account_id and r.transaction_type and r.timestamp is not None
              and r.amount is not None and math.isfinite(r.amount) and r.amount > 0)
        if ok:
            hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
            exact[(r.transaction_type, hour)].add(r.account_id)
    got = {(r.transaction_type, r.hour_window): r.accounts_estimate for r in jobs.hourly_distinct_accounts_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, accts in exact.items():
        assert abs(got[k] - len(accts)) <= max(0.1 * len(accts), 2), k


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_messages_to_silver_and_hourly(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = pq.read_table(os.path.join(data_dir, "bank_messages.parquet")).to_pylist()
    best = {}
    for row in table:
        reason, f = decode(row["payload"])
        if reason or not (math.isfinite(f["amount"]) and f["amount"] > 0):
            continue
        key = (f["timestamp"], f["amount"], f["account_id"], f["transaction_type"])
        if f["transaction_id"] not in best or key < best[f["transaction_id"]][0]:
            best[f["transaction_id"]] = (key, f)
    got = {}
    for r in jobs.messages_to_silver(spark, data_dir).collect():
        assert r.transaction_id not in got
        got[r.transaction_id] = (r.account_id, r.amount, r.transaction_type, r.timestamp)
    assert got == {
        tid: (f["account_id"], f["amount"], f["transaction_type"], f["timestamp"]) for tid, (_, f) in best.items()
    }
    hourly = defaultdict(lambda: [0, 0.0])
    for _, f in best.values():
        h = hourly[(f["transaction_type"], f["timestamp"].replace(minute=0, second=0, microsecond=0))]
        h[0] += 1
        h[1] += f["amount"]
    rows = jobs.messages_to_gold_hourly(spark, data_dir).collect()
    assert len(rows) == len(hourly)
    for r in rows:
        n, total = hourly[(r.transaction_type, r.hour_window)]
        assert r.total_transactions == n and math.isclose(r.total_amount, total, rel_tol=1e-12)


def test_pseudonym_key_is_in_no_plan(spark, capsys):
    df = spark.createDataFrame([("ACC-1",)], "account_id string").select(keyed_token("account_id", "made-up-key").alias("t"))
    df.collect()
    df.explain(True)
    shown = capsys.readouterr().out
    padded = b"made-up-key".ljust(64, b"\0")
    for pad in (0x36, 0x5C):
        key = bytes(b ^ pad for b in padded)
        assert key[:11].hex() not in shown.lower() and key[:11].decode("latin-1") not in shown
    assert "made-up-key" not in shown
