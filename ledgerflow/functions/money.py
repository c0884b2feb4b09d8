"""Exact money aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed as decimals with six fraction digits so totals do not
# depend on row order or partitioning, then returned as double.
SUM_TYPE = "decimal(28,6)"


def exact_sum(c) -> Column:
    """Sum of finite double amounts, returned as double.

    What the decimal can't hold, amounts from 1e22 and digits beyond the sixth,
    is summed apart as double; for ordinary amounts that part is zero.
    """
    col = F.col(c) if isinstance(c, str) else c
    held = col.try_cast(SUM_TYPE)
    rest = col - F.coalesce(held.cast("double"), F.lit(0.0))
    return F.coalesce(F.sum(held).cast("double"), F.lit(0.0)) + F.sum(rest)
