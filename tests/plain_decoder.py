"""A plain-Python statement of message validation, used to check the Spark decoder."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = ("transaction_id", "account_id", "amount", "transaction_type", "timestamp")
_TS = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?"
)


class _Reject(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise _Reject(name)


def parse_instant(text: str):
    m = _TS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    micros = int((frac or "").ljust(6, "0") or 0)
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        oh, om = int(zone[1:3]), int(zone[4:6])
        if om > 59 or oh > 23:
            return None
        offset = dt.timedelta(hours=oh, minutes=om) * (1 if zone[0] == "+" else -1)
    return base + dt.timedelta(microseconds=micros) - offset


def decode(payload):
    """(reason or None, fields dict or None) for one payload."""
    try:
        obj = json.loads(payload, object_pairs_hook=_no_duplicates, parse_constant=_no_constants)
    except (ValueError, _Reject, TypeError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if any(obj.get(f) is None for f in FIELDS):
        return "missing_field", None
    amount = obj["amount"]
    if isinstance(amount, bool) or not isinstance(amount, (int, float)):
        return "wrong_type", None
    if any(not isinstance(obj[f], str) for f in FIELDS if f != "amount"):
        return "wrong_type", None
    instant = parse_instant(obj["timestamp"])
    if instant is None:
        return "bad_timestamp", None
    out = dict(obj)
    out["amount"] = float(amount) if not isinstance(amount, float) or math.isfinite(amount) else amount
    out["timestamp"] = instant
    return None, {f: out[f] for f in FIELDS}
