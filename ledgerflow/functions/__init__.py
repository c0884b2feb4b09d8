"""Column-level helpers: pure Spark SQL expressions, no Python UDFs."""

from ledgerflow.functions.money import exact_sum
from ledgerflow.functions.predicates import (
    is_valid_transaction,
    valid_amount,
)
from ledgerflow.functions.timecols import (
    iso_utc_text,
    lag_seconds,
    parse_iso_instant,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "exact_sum",
    "is_valid_transaction",
    "iso_utc_text",
    "lag_seconds",
    "parse_iso_instant",
    "utc_date",
    "utc_hour_start",
    "valid_amount",
]
