"""Bronze -> Silver: the cleaning and deduplication step of the medallion pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.operators.cleaning import deduplicate, keep_valid, normalize_timestamp
from ledgerflow.schemas import SILVER_COLUMNS


def to_silver(bronze: DataFrame) -> DataFrame:
    """One row per transaction_id with at least one valid row.

    Validity is judged per row before deduplication, so an invalid copy never
    hides a valid copy of the same id. Among valid copies the survivor is the
    earliest by (timestamp, amount, account_id, transaction_type). Text is kept
    exactly as landed. Output: the five declared Silver columns.
    """
    rows = normalize_timestamp(bronze).select(*SILVER_COLUMNS)
    return deduplicate(keep_valid(rows))
