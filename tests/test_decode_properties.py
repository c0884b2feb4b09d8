"""Property test: the Spark decoder agrees with the plain-Python decoder on generated payloads."""

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.sources.messages import decode_messages
from tests.plain_decoder import decode

FIELDS = ("transaction_id", "account_id", "amount", "transaction_type", "timestamp")

scalars = (
    st.none()
    | st.booleans()
    | st.integers(-(10**30), 10**30)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=8)
)
values = st.recursive(
    scalars,
    lambda kids: st.lists(kids, max_size=3) | st.dictionaries(st.text(max_size=4), kids, max_size=3),
    max_leaves=8,
)


@st.composite
def timestamps(draw):
    moment = draw(st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)))
    text = moment.strftime("%Y-%m-%dT%H:%M:%S")
    digits = draw(st.integers(0, 7))
    if digits:
        text += "." + f"{moment.microsecond:06d}"[:digits].ljust(digits, "5")
    zone = draw(st.sampled_from(["", "Z", "+02:00", "-05:30", "+18:00", "+19:00", "-23:59", "+24:00", "+01:60", " "]))
    return draw(st.sampled_from([text + zone, text.replace("T", " "), text[:10], text[11:], "junk"]))


@st.composite
def payloads(draw):
    body = {
        "transaction_id": draw(st.text(min_size=1, max_size=12)),
        "account_id": draw(st.sampled_from(["ACC-1001", "acc-1", " ACC-2718\t", "ÄCC-9"])),
        "amount": draw(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False) | st.integers(-100, 10**6)),
        "transaction_type": draw(st.sampled_from(["DEPOSIT", "payment", "TRANSFER ", "REFUND"])),
        "timestamp": draw(timestamps()),
    }
    for name in FIELDS:
        change = draw(st.integers(0, 9))
        if change == 0:
            body.pop(name)
        elif change == 1:
            body[name] = draw(values)
    for _ in range(draw(st.integers(0, 2))):
        body[draw(st.text(min_size=1, max_size=6))] = draw(values)
    keys = list(body)
    order = draw(st.permutations(keys))
    text = json.dumps({k: body[k] for k in order}, ensure_ascii=draw(st.booleans()))
    mutation = draw(st.integers(0, 9))
    if mutation == 0:
        text = text[: draw(st.integers(0, max(len(text) - 1, 0)))]
    elif mutation == 1:
        text += draw(st.sampled_from([" x", "}", "]", "{}", ' "a"', ",{}", "\n", "  ", "]]", "}{"]))
    elif mutation == 2:
        text = "[" + text + "]"
    elif mutation == 3 and text.endswith("}") and len(text) > 2:
        text = text[:-1] + ', "amount": 1}'
    elif mutation == 4:
        text = text.replace('"', "'")
    return text


def _micros(t):
    return int((t - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000 + t.microsecond


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(batch=st.lists(payloads(), min_size=40, max_size=80))
def test_decoder_agrees_with_plain_python(spark, batch):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)], "message_id long, payload string")
    got = {
        r.message_id: r
        for r in decode_messages(df)
        .select("message_id", "reason", *FIELDS[:-1], F.unix_micros("timestamp").alias("us"))
        .collect()
    }
    for i, payload in enumerate(batch):
        reason, fields = decode(payload)
        r = got[i]
        assert r.reason == reason, (payload, r.reason, reason)
        if fields:
            assert r.transaction_id == fields["transaction_id"] and r.account_id == fields["account_id"]
            assert r.transaction_type == fields["transaction_type"]
            assert r.amount == fields["amount"] or (math.isinf(r.amount) and math.isinf(fields["amount"])), payload
            assert r.us == _micros(fields["timestamp"]), payload


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(batch=st.lists(payloads(), min_size=30, max_size=60))
def test_extra_fields_agree_with_plain_python(spark, batch):
    from collections import Counter

    from ledgerflow.operators.delivery import extra_fields

    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)], "message_id long, payload string")
    got = {r.field_name: r.rows for r in extra_fields(decode_messages(df)).collect()}
    expected = Counter()
    for payload in batch:
        reason, _ = decode(payload)
        if reason != "malformed":
            expected.update(k for k in json.loads(payload) if k not in FIELDS)
    assert got == dict(expected)
