"""Strict decoding of delivered messages and encoding of rows as messages.

A message is accepted when its payload is exactly one JSON object (RFC 8259)
whose transaction_id, account_id and transaction_type are strings, whose
amount is a number and whose timestamp is ISO-8601 text naming a real instant.
A rejected message keeps the first failing check as its reason, in this
order: malformed, missing_field, wrong_type, bad_timestamp.

Decoding runs entirely in Spark's JSON-to-variant parser and SQL built-ins.
The variant parser already refuses single quotes, NaN and Infinity tokens,
duplicate keys, raw control characters and truncated text. It stops after the
first complete value, so a separate structural check rejects anything that
follows the object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.timecols import iso_utc_text, parse_iso_instant
from ledgerflow.schemas import MESSAGE_FIELDS

ACCEPTED = "accepted"
REJECTED = "rejected"

# Rejection reasons, in the order the checks run.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
BAD_TIMESTAMP = "bad_timestamp"
REJECT_REASONS = (MALFORMED, MISSING_FIELD, WRONG_TYPE, BAD_TIMESTAMP)

_STRING_FIELDS = ("transaction_id", "account_id", "transaction_type", "timestamp")

# A JSON string literal, written with possessive quantifiers so very long
# payloads do not exhaust the regex engine's stack.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# With string literals blanked: optional JSON white space, '{', anything, '}',
# optional white space, end of text.
_ONE_OBJECT_SHAPE = r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*\z"
# Variant type names of JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))\z"


def _bracket_step(c: Column) -> Column:
    return F.when(c.isin("{", "["), 1).when(c.isin("}", "]"), -1).otherwise(0)


# Bracket pairs removed by regex before the rare per-character depth scan;
# payloads nested deeper than this inside the object fall back to the scan.
_PAIR_PASSES = 6


def _never_below_zero(brackets: Column) -> Column:
    """True when the running bracket depth of `brackets` never drops below zero."""
    return F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("lo")),
        lambda acc, c: F.struct(
            (acc["d"] + _bracket_step(c)).alias("d"),
            F.least(acc["lo"], acc["d"] + _bracket_step(c)).alias("lo"),
        ),
    )["lo"] >= 0


def _flag_single_object(df: DataFrame, payload: str, out: str) -> DataFrame:
    """Add boolean `out`: true when no JSON value follows the first top-level object.

    String literals are blanked and the rest reduced to its brackets. Inside
    the outer pair the brackets must balance: adjacent pairs are removed by a
    few regex passes, which empties any balanced sequence of moderate depth.
    If something is left (an object that closed early, or deep nesting), a
    per-character scan decides whether the depth ever drops below zero. Each
    stage is its own projection, so the regex work stays in generated code
    and only the rare fallback is interpreted.
    """
    blanked = df.withColumn("__blank", F.regexp_replace(F.col(payload), _JSON_STRING, '""'))
    brackets = F.regexp_replace(F.col("__blank"), r"[^\[\]{}]", "")
    staged = blanked.withColumn("__shape", F.col("__blank").rlike(_ONE_OBJECT_SHAPE)).withColumn(
        "__inner", brackets.substr(F.lit(2), F.length(brackets) - 2)
    )
    reduced = F.col("__inner")
    for _ in range(_PAIR_PASSES):
        reduced = F.regexp_replace(reduced, r"\{\}|\[\]", "")
    staged = staged.withColumn("__reduced", reduced)
    single = F.col("__shape") & F.when(F.col("__reduced") == F.lit(""), F.lit(True)).otherwise(
        _never_below_zero(F.col("__inner"))
    )
    return staged.withColumn(out, single).drop("__blank", "__shape", "__inner", "__reduced")


def decode_messages(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Validate and decode every delivered message; one output row per input row.

    Adds `status` ('accepted' or 'rejected'), `reason` (NULL when accepted) and
    the five decoded fields (NULL when rejected): amount as double, timestamp
    as a UTC instant with microseconds, text exactly as sent. All input
    columns are kept. Works unchanged on streaming DataFrames.

    The payload is parsed once; field extraction and the checks are separate
    projections over the parsed value, which the optimizer keeps apart
    because the parse is too costly to repeat.
    """
    keep = [c for c in df.columns if c not in ("status", "reason", *MESSAGE_FIELDS)]
    parsed = _flag_single_object(df.select(*keep, F.try_parse_json(F.col(payload)).alias("__v")), payload, "__single")
    v = F.col("__v")
    fields = parsed.select(
        *keep,
        F.coalesce(
            v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT") & F.col("__single"), F.lit(False)
        ).alias("__object"),
        *[F.variant_get(v, f"$.{n}", "variant").alias(f"__{n}") for n in MESSAGE_FIELDS],
    )
    kind = {n: F.schema_of_variant(F.col(f"__{n}")) for n in MESSAGE_FIELDS}
    missing = F.lit(False)
    for n in MESSAGE_FIELDS:
        missing = missing | F.col(f"__{n}").isNull() | (kind[n] == F.lit("VOID"))
    wrong = ~kind["amount"].rlike(_NUMBER_TYPES)
    for n in _STRING_FIELDS:
        wrong = wrong | (kind[n] != F.lit("STRING"))
    text = {n: F.variant_get(F.col(f"__{n}"), "$", "string") for n in _STRING_FIELDS}
    checked = fields.select(
        *keep,
        *[F.col(f"__{n}") for n in MESSAGE_FIELDS],
        F.when(~F.col("__object"), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(wrong, F.lit(WRONG_TYPE))
        .alias("__early"),
    ).select(
        *keep,
        "__early",
        *[F.when(F.col("__early").isNull(), text[n]).alias(n) for n in _STRING_FIELDS if n != "timestamp"],
        F.when(F.col("__early").isNull(), F.variant_get(F.col("__amount"), "$", "double")).alias("amount"),
        F.when(F.col("__early").isNull(), parse_iso_instant(text["timestamp"])).alias("timestamp"),
    )
    reason = F.coalesce(F.col("__early"), F.when(F.col("timestamp").isNull(), F.lit(BAD_TIMESTAMP)))
    ok = reason.isNull()
    out = [
        *[F.col(c) for c in keep],
        F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        reason.alias("reason"),
        *[F.when(ok, F.col(n)).alias(n) for n in MESSAGE_FIELDS],
    ]
    # Each row is emitted through a one-element generator. Filters applied
    # later on status or decoded fields then stay above it instead of being
    # rewritten into the full decode expressions below, which would parse
    # every payload again for each condition.
    return checked.select(F.inline(F.array(F.struct(*out))))


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded deliveries into Bronze rows and rejects.

    Bronze rows carry the five decoded fields, `data` NULL, and the delivery's
    message_id and publish_time. Rejects keep message_id, publish_time,
    payload and reason.
    """
    accepted = decoded.filter(F.col("status") == F.lit(ACCEPTED)).select(
        *MESSAGE_FIELDS,
        F.lit(None).cast("string").alias("data"),
        "message_id",
        "publish_time",
    )
    rejected = decoded.filter(F.col("status") == F.lit(REJECTED)).select(
        "message_id", "publish_time", "payload", "reason"
    )
    return accepted, rejected


def encode_messages(df: DataFrame) -> DataFrame:
    """Export transactions as wire messages: (message_id, value JSON text).

    Rows missing any of the five fields, or with a non-finite amount, are
    skipped. Timestamps are written as UTC text with six fraction digits so
    decoding returns the exact instant; text is kept as stored and escaped as
    JSON requires.
    """
    complete = F.lit(True)
    for name in MESSAGE_FIELDS:
        complete = complete & F.col(name).isNotNull()
    finite = (F.col("amount") > F.lit(float("-inf"))) & (F.col("amount") < F.lit(float("inf")))
    body = F.to_json(
        F.struct(
            "transaction_id",
            "account_id",
            "amount",
            "transaction_type",
            iso_utc_text("timestamp").alias("timestamp"),
        )
    )
    return df.filter(complete & finite).select("message_id", body.alias("value"))
