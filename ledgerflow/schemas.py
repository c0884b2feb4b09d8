"""Declared schemas of the wire message and the medallion tables."""

from pyspark.sql import types as T

# The five fields every transaction message carries, in wire order.
MESSAGE_FIELDS = ("transaction_id", "account_id", "amount", "transaction_type", "timestamp")

# Columns that must be present (non-NULL) on a Bronze row; `data` is optional.
REQUIRED_BRONZE_COLUMNS = MESSAGE_FIELDS

# Transaction types the producer is meant to send.
KNOWN_TRANSACTION_TYPES = ("DEPOSIT", "WITHDRAWAL", "PAYMENT", "TRANSFER")

BRONZE = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("data", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
])

# Successive Bronze batches in one table: all rows of a batch landed at the same time.
LANDINGS = T.StructType([*BRONZE.fields, T.StructField("landed_at", T.TimestampType())])

# Bronze as declared: the five message fields are required, `data` optional.
# Tables read back from Parquet report every column as nullable, so this is
# checked row by row (see operators.contracts), not trusted from the file.
DECLARED_BRONZE = T.StructType(
    [T.StructField(f.name, f.dataType, f.name not in REQUIRED_BRONZE_COLUMNS) for f in BRONZE.fields]
)

SILVER = T.StructType([f for f in BRONZE.fields if f.name in MESSAGE_FIELDS])

GOLD_TOTALS = T.StructType([
    T.StructField("transaction_type", T.StringType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
])

GOLD_HOURLY = T.StructType([
    T.StructField("transaction_type", T.StringType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("hour_window", T.TimestampType()),
])



def _declared(columns: T.StructType, optional: tuple[str, ...] = ()) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, f.name in optional) for f in columns.fields])


# What readers may rely on: the columns of each table, required unless nullable. Bronze
# also stores how each message was delivered, which is not declared.
DECLARED_TABLES = {
    "bronze": _declared(T.StructType([f for f in BRONZE.fields if f.name in (*MESSAGE_FIELDS, "data")]), ("data",)),
    "silver": _declared(SILVER),
    "gold_totals": _declared(GOLD_TOTALS),
    "gold_hourly": _declared(GOLD_HOURLY, ("hour_window",)),
}

# One delivery of a message from the transaction topic, before any check.
MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("delivery_attempt", T.IntegerType()),
])

SILVER_COLUMNS = tuple(f.name for f in SILVER.fields)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE.fields)
