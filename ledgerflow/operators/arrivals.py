"""How a newly landed Bronze batch relates to the history already processed.

Of the history only rows whose id is in the batch are kept, so a small batch never
shuffles it. Both tables are then tagged and folded: rows that are identical in all
Bronze columns become one row with its counts. Every later step works on the
folded rows, so the copies of a hot id are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.predicates import is_valid_transaction
from ledgerflow.functions.timecols import utc_date
from ledgerflow.schemas import BRONZE_COLUMNS


def fold_copies(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each distinct Bronze row of the ids in `arrivals`, with `history_rows` and `arrival_rows`, how often either
    table has it (NULL equals NULL, NaN equals NaN)."""
    ids = arrivals.select("transaction_id").distinct()
    tagged = history.join(ids, "transaction_id", "left_semi").select(*BRONZE_COLUMNS, F.lit(0).alias("arrived")).unionByName(
        arrivals.select(*BRONZE_COLUMNS, F.lit(1).alias("arrived"))
    )
    return tagged.groupBy(*BRONZE_COLUMNS).agg(
        F.count_if(F.col("arrived") == 0).alias("history_rows"), F.count_if(F.col("arrived") == 1).alias("arrival_rows")
    )


def classify_arrivals(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per transaction_id in `arrivals`: class 'new' (unknown to history),
    'redelivery' (every arrival row repeats a history row exactly) or
    'revision', and arrival_rows. Rows without an id are always 'new'."""
    per_id = fold_copies(history, arrivals).groupBy("transaction_id").agg(
        F.sum("arrival_rows").alias("arrival_rows"),
        F.bool_or(F.col("history_rows") > 0).alias("known"),
        F.bool_and((F.col("arrival_rows") == 0) | (F.col("history_rows") > 0)).alias("all_redelivered"),
    )
    return per_id.where("arrival_rows > 0").select(
        "transaction_id",
        F.when(F.col("transaction_id").isNull() | ~F.col("known"), F.lit("new"))
        .when(F.col("all_redelivered"), F.lit("redelivery"))
        .otherwise(F.lit("revision"))
        .alias("class"),
        "arrival_rows",
    )


def touched_dates(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Dates a merge of `arrivals` may rewrite: for the ids having a valid
    arrival row that is not an exact repeat of history, the UTC dates on which
    they have a valid row in either table, with the number of such ids."""
    per_date = (
        fold_copies(history, arrivals)
        .where(is_valid_transaction())
        .groupBy("transaction_id", utc_date("timestamp").alias("event_date"))
        .agg(F.bool_or(F.col("history_rows") == 0).alias("changed"))
    )
    # An id has at most one row per date here, so its window stays small.
    anywhere = F.bool_or("changed").over(Window.partitionBy("transaction_id"))
    return (
        per_date.select("event_date", anywhere.alias("changed"))
        .where("changed")
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("ids"))
    )
