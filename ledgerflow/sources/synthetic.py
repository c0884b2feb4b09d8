"""Synthetic Bronze rows for load tests at any scale.

Rows follow the producer's value ranges: version-4 UUID ids, accounts
ACC-1000 to ACC-9999, amounts 10.00 to 5000.00 in cents, four transaction
types, event times `step_ms` apart from `start`. Each field is a hash of
(seed, field, row number), so the output is the same however Spark splits
`spark.range` into partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Transaction types the producer sends.
TYPES = ("DEPOSIT", "WITHDRAWAL", "PAYMENT", "TRANSFER")


def _digest(seed: int, field: str) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:{field}:"), F.col("id").cast("string")))


def _hash(seed: int, field: str) -> Column:
    """First 8 hex digits of the field's digest as a non-negative integer."""
    return F.conv(F.substring(_digest(seed, field), 1, 8), 16, 10).cast("long")


def _uuid4(h: Column) -> Column:
    """Version 4 UUID text from 32 hex digits."""
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def generate_transactions(
    spark: SparkSession,
    n: int,
    seed: int = 42,
    start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
    step_ms: int = 500,
    partitions: int | None = None,
) -> DataFrame:
    """`n` Bronze rows (eight columns; data NULL, publish_time equal to the event time)."""
    start_us = int(start.timestamp()) * 1_000_000
    event = F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(step_ms * 1000))
    return spark.range(0, n, 1, partitions).select(
        _uuid4(_digest(seed, "transaction_id")).alias("transaction_id"),
        F.concat(F.lit("ACC-"), (F.lit(1000) + _hash(seed, "account") % 9000).cast("string")).alias("account_id"),
        ((F.lit(1000) + _hash(seed, "amount") % 499001) / F.lit(100.0)).alias("amount"),
        F.element_at(F.array(*[F.lit(t) for t in TYPES]), (_hash(seed, "type") % 4 + 1).cast("int")).alias("transaction_type"),
        event.alias("timestamp"),
        F.lit(None).cast("string").alias("data"),
        F.col("id").alias("message_id"),
        event.alias("publish_time"),
    )


# What a run asks for when it doesn't say.
DEFAULT_MESSAGES = 50
DEFAULT_DELAY_MS = 500
# Rows of one run that are generated together.
RUN_BLOCK = 50_000
# Most tasks that the blocks are dealt to.
MOST_PARTS = 10_000


def generate_runs(runs: DataFrame) -> DataFrame:
    """The transactions that load-test runs ask for: one row per run and message.

    `runs` holds run_id, seed, started_at, num_messages and delay_ms. NULL messages and delays mean the
    defaults, and NULL is a seed like any other. Messages are numbered from 0 and lie the run's delay
    apart. Accounts, amounts and types follow from the seed and that number, so runs that
    share a seed share them; ids follow from the run too and never repeat.

    Requests are cut into blocks, which are dealt out evenly before they become rows, so a very
    large run is shared by many tasks.
    """
    asked = runs.select(
        "run_id",
        "seed",
        "started_at",
        F.coalesce("num_messages", F.lit(DEFAULT_MESSAGES)).cast("long").alias("messages"),
        F.coalesce("delay_ms", F.lit(DEFAULT_DELAY_MS)).cast("long").alias("delay"),
    ).where("messages > 0")
    n_blocks = asked.agg(F.sum(F.ceil(F.col("messages") / RUN_BLOCK))).first()[0] or 1
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("messages") - 1, F.lit(RUN_BLOCK).cast("long")))
    # A fixed number of parts, since adaptive execution would join such small rows into one task.
    blocks = asked.withColumn("first", first).repartition(min(n_blocks, MOST_PARTS))
    last = F.least(F.col("messages"), F.col("first") + RUN_BLOCK) - 1
    rows = blocks.withColumn("seq", F.explode(F.sequence("first", last)))

    def drawn(field: str, values: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(field), "seed", "seq"), F.lit(values))

    return rows.select(
        "run_id",
        "seq",
        _uuid4(F.md5(F.concat_ws(":", F.lit("run"), "run_id", "seq"))).alias("transaction_id"),
        F.concat(F.lit("ACC-"), (F.lit(1000) + drawn("account", 9000)).cast("string")).alias("account_id"),
        ((F.lit(1000) + drawn("amount", 499_001)) / F.lit(100.0)).alias("amount"),
        F.element_at(F.array(*[F.lit(t) for t in TYPES]), (drawn("type", 4) + 1).cast("int")).alias("transaction_type"),
        F.timestamp_micros(F.unix_micros("started_at") + F.col("seq") * F.col("delay") * 1000).alias("timestamp"),
        F.lit(None).cast("string").alias("data"),
    )
