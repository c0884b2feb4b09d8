"""Bronze -> Silver row operators: timestamp normalisation, validity filters, deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.predicates import valid_amount
from ledgerflow.functions.timecols import parse_iso_instant

# Survivor order among conflicting valid copies of one transaction id:
# earliest event time first, then smallest amount, then account and type text.
SURVIVOR_ORDER = ("timestamp", "amount", "account_id", "transaction_type")


def normalize_timestamp(df: DataFrame, col: str = "timestamp") -> DataFrame:
    """Make `col` a timestamp: text is parsed strictly as ISO-8601 (UTC when no
    zone is given, NULL when unparseable); timestamps pass through unchanged."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.StringType):
        return df.withColumn(col, parse_iso_instant(col))
    if isinstance(dtype, T.TimestampType):
        return df
    return df.withColumn(col, F.col(col).cast("timestamp"))


def keep_positive(df: DataFrame, col: str = "amount") -> DataFrame:
    """Keep rows whose amount is a finite number above zero (drops zero,
    negative, NaN, infinite and NULL amounts)."""
    return df.filter(valid_amount(col))


def keep_valid(df: DataFrame) -> DataFrame:
    """Keep rows that may become Silver: the five fields present and a finite
    positive amount. The null checks and amount bounds reach the scan."""
    conds = [F.col(c).isNotNull() for c in ("transaction_id", "account_id", "transaction_type", "timestamp")]
    cond = valid_amount("amount")
    for c in conds:
        cond = cond & c
    return df.filter(cond)


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = ("transaction_id",),
    order_by: Sequence[str] = SURVIVOR_ORDER,
) -> DataFrame:
    """One whole row per key: the row that is smallest by `order_by`, then by
    the remaining columns, so the survivor is the same however the input is
    ordered or partitioned.

    Planned as a grouped `min` over a struct: the partial aggregate before the
    shuffle folds all copies of a key within a task, so a key carrying a large
    share of the rows costs one row per task in the exchange.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordered = [*order_by, *rest]
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*ordered)).alias("__survivor"))
        .select(*keys, *[F.col(f"__survivor.{c}").alias(c) for c in ordered])
        .select(*df.columns)
    )

