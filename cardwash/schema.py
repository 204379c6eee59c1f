"""Declared layout of transaction data.

Raw transaction files carry nine columns that bind by position. They are read
as text and typed afterwards, so a bad cell costs that cell and not the row.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine data columns of a raw transaction file, in file order.
DATA_COLUMNS = [
    "transaction_id",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
]

SOURCE_FILE = "source_file"
MONTH_COLUMN = "month_year"
LABEL_COLUMNS = ["tx_fraud", "tx_fraud_scenario"]

# Declared types of the typed rows. tx_datetime stays text until it is repaired.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("tx_datetime", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("terminal_id", T.LongType()),
        T.StructField("tx_amount", T.DoubleType()),
        T.StructField("tx_time_seconds", T.LongType()),
        T.StructField("tx_time_days", T.IntegerType()),
        T.StructField("tx_fraud", T.IntegerType()),
        T.StructField("tx_fraud_scenario", T.IntegerType()),
    ]
)

# Columns of cleaned rows, as written to the monthly dataset.
CLEAN_COLUMNS = [
    "transaction_id",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
    MONTH_COLUMN,
]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("tx_datetime", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("terminal_id", T.LongType()),
        T.StructField("tx_amount", T.DoubleType()),
        T.StructField("tx_time_seconds", T.LongType()),
        T.StructField("tx_time_days", T.IntegerType()),
        T.StructField("tx_fraud", T.IntegerType()),
        T.StructField("tx_fraud_scenario", T.IntegerType()),
        T.StructField(MONTH_COLUMN, T.StringType()),
    ]
)

CUSTOMER_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("average_amount", T.DoubleType()),
        T.StructField("median_amount", T.DoubleType()),
        T.StructField("terminal_id", T.LongType()),
    ]
)

GLOBAL_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("most_freq_terminal", T.LongType()),
        T.StructField("average_amount", T.DoubleType()),
        T.StructField("median_amount", T.DoubleType()),
    ]
)


def text_schema(schema: T.StructType = TRANSACTION_SCHEMA) -> T.StructType:
    """The same columns as ``schema``, every one as nullable text."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def as_struct(schema: T.StructType | str) -> T.StructType:
    """Accept a ``StructType`` or a DDL string."""
    if isinstance(schema, T.StructType):
        return schema
    return T.StructType.fromDDL(schema)
