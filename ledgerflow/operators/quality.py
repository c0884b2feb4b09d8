"""Data-quality gate and observability over Bronze.

Three row rules guard the Silver build:

* ``id_not_null``: transaction_id is present;
* ``amount_positive``: amount is a finite number above zero;
* ``required_fields``: account_id, transaction_type and timestamp are present.

A rule that cannot be evaluated (a NULL result) counts as failed. Failure
counts, per-column null counts and an hourly volume/null-rate monitor are
computed in single aggregation passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.predicates import valid_amount
from ledgerflow.functions.timecols import utc_hour_start

RULES = ("id_not_null", "amount_positive", "required_fields")

# Periods of the monitor's grid that one row expands into.
_GRID_BLOCK = 1000


def rule_checks() -> dict[str, Column]:
    """Each rule as a boolean column that is never NULL (NULL counts as failed)."""
    return {
        "id_not_null": F.col("transaction_id").isNotNull(),
        "amount_positive": F.coalesce(valid_amount("amount"), F.lit(False)),
        "required_fields": F.col("account_id").isNotNull()
        & F.col("transaction_type").isNotNull()
        & F.col("timestamp").isNotNull(),
    }


def with_failed_rules(df: DataFrame) -> DataFrame:
    """Add `failed_rules`: names of the failed rules in rule order, empty when all pass."""
    checks = rule_checks()
    failed = F.array_compact(F.array(*[F.when(~checks[r], F.lit(r)) for r in RULES]))
    return df.withColumn("failed_rules", failed)


def quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passing rows, quarantined rows with `failed_rules`)."""
    checked = with_failed_rules(df)
    passed = checked.filter(F.size("failed_rules") == 0).drop("failed_rules")
    quarantined = checked.filter(F.size("failed_rules") > 0)
    return passed, quarantined


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def quality_report(df: DataFrame) -> DataFrame:
    """One row per rule: checked_rows, failed_rows, failed_share (NULL when nothing was checked)."""
    checks = rule_checks()
    counts = df.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        *[F.count_if(~checks[r]).alias(r) for r in RULES],
    )
    per_rule = counts.select(
        "checked_rows",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("failed_rows")) for r in RULES])).alias("x"),
    )
    return per_rule.select(
        F.col("x.rule").alias("rule"),
        "checked_rows",
        F.col("x.failed_rows").cast("long").alias("failed_rows"),
        _share(F.col("x.failed_rows"), F.col("checked_rows")).alias("failed_share"),
    )


def column_null_profile(df: DataFrame) -> DataFrame:
    """One row per column: null_rows and null_share of the table's rows.

    NaN and empty text are values, not NULLs.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)],
    )
    per_col = counts.select(
        "__rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_rows"))
                    for i, c in enumerate(df.columns)
                ]
            )
        ).alias("x"),
    )
    return per_col.select(
        F.col("x.column_name").alias("column_name"),
        F.col("x.null_rows").cast("long").alias("null_rows"),
        _share(F.col("x.null_rows"), F.col("__rows")).alias("null_share"),
    )


def hourly_counts(df: DataFrame, period: str = "1 hour") -> DataFrame:
    """Per UTC event hour that has rows: row_count, and null_rows with a NULL account, amount or type.

    `period` may name another fixed length. Rows without a timestamp are left out.
    """
    ts = F.col("timestamp")
    null_row = F.col("account_id").isNull() | F.col("amount").isNull() | F.col("transaction_type").isNull()
    bucket = utc_hour_start(ts) if period == "1 hour" else F.window(ts, period).start
    return (
        df.filter(ts.isNotNull())
        .groupBy(bucket.alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(null_row).alias("null_rows"))
    )


def volume_null_monitor(
    df: DataFrame,
    lookback: int = 24,
    drop_ratio: float = 0.5,
    null_jump: float = 0.05,
    period: str = "1 hour",
) -> DataFrame:
    """Per UTC event hour, volume and null rate against the preceding `lookback` hours.

    `period` may name another fixed length ("15 minutes", "1 day"); periods
    are then epoch-aligned and `hour_start` holds each period's start.

    Every hour from the first to the last one holding a timestamp gets a row,
    empty hours included (row_count 0, null_rate NULL). baseline_count is the
    mean row_count of up to `lookback` preceding hours; baseline_null_rate the
    mean null_rate of the preceding hours that have rows. volume_drop flags
    row_count < drop_ratio x baseline_count; null_spike flags null_rate above
    baseline_null_rate + null_jump. A NULL comparison is not a flag.

    The hourly counts are checkpointed, so the rows are scanned once. They
    hold one row per hour of the time span, whatever the data volume.
    """
    return monitor_hours(hourly_counts(df, period).checkpoint(), lookback, drop_ratio, null_jump, period)


def monitor_hours(
    hourly: DataFrame,
    lookback: int = 24,
    drop_ratio: float = 0.5,
    null_jump: float = 0.05,
    period: str = "1 hour",
    tolerance: float = 0.0,
) -> DataFrame:
    """The monitor's rows from counts per hour, as `hourly_counts` gives them (see `volume_null_monitor`).

    `hourly` is read several times, so it should be stored. Trailing means are computed by sending each
    hour's figures to the `lookback` hours after it and averaging per receiving hour, a
    distributed aggregation rather than a single-partition window. A null rate within `tolerance` of the limit is no spike.
    """
    step = F.expr(f"INTERVAL {period}")
    span = hourly.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    # Blocks of periods first, dealt out before each becomes its periods: one far-off time makes a long grid.
    blocks = span.select("hi", F.explode(F.sequence("lo", "hi", step * _GRID_BLOCK)).alias("first")).repartition("first")
    last = F.least(F.col("hi"), F.col("first") + step * (_GRID_BLOCK - 1))
    grid = blocks.select(F.explode(F.sequence("first", last, step)).alias("hour_start"))
    filled = (
        grid.join(hourly, "hour_start", "left")
        .select(
            "hour_start",
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            F.coalesce("null_rows", F.lit(0)).cast("long").alias("null_rows"),
        )
        .withColumn("null_rate", _share(F.col("null_rows"), F.col("row_count")))
    )
    sent = filled.select(
        "hour_start", "row_count", "null_rate", F.explode(F.sequence(F.lit(1), F.lit(lookback))).alias("k")
    ).select(
        (F.col("hour_start") + step * F.col("k")).alias("hour_start"),
        "row_count",
        "null_rate",
    )
    baseline = sent.groupBy("hour_start").agg(
        F.avg("row_count").alias("baseline_count"),
        F.avg("null_rate").alias("baseline_null_rate"),
    )
    out = filled.join(baseline, "hour_start", "left")
    return out.select(
        "hour_start",
        "row_count",
        "null_rows",
        "null_rate",
        "baseline_count",
        "baseline_null_rate",
        F.coalesce(F.col("row_count") < F.lit(drop_ratio) * F.col("baseline_count"), F.lit(False)).alias("volume_drop"),
        F.coalesce(F.col("null_rate") > F.col("baseline_null_rate") + F.lit(null_jump + tolerance), F.lit(False)).alias("null_spike"),
    )


def check_rules(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The quality gate in one call: (passing rows, quarantined rows with
    `failed_rules`, per-rule failure report)."""
    passed, quarantined = quarantine(df)
    return passed, quarantined, quality_report(df)
