"""Row-validity predicates shared by Silver, quality rules and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import MESSAGE_FIELDS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_amount(amount="amount") -> Column:
    """True when the amount is a finite number above zero.

    Spark orders NaN above +Infinity, so the upper bound drops NaN and both
    infinities; NULL gives NULL, which filters treat as false. Both bounds are
    plain comparisons and reach the Parquet scan as pushed filters.
    """
    a = _col(amount)
    return (a > F.lit(0.0)) & (a < F.lit(float("inf")))


def is_valid_transaction() -> Column:
    """A Bronze row that may become Silver: all five fields present, amount finite and positive.

    Never NULL: a row whose validity cannot be decided is invalid.
    """
    present = [F.col(c).isNotNull() for c in MESSAGE_FIELDS if c != "amount"]
    cond = valid_amount("amount")
    for p in present:
        cond = cond & p
    return F.coalesce(cond, F.lit(False))
