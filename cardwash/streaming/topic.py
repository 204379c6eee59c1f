"""The live transaction topic: reading records and parsing their JSON values.

Records have the Kafka source's shape: ``key, value`` (binary), ``topic,
partition, offset, timestamp, timestamp_type``. In production the stream
comes from Kafka; a folder of files with the same columns (as an archive of
the topic) is read the same way with a declared schema.

Values are parsed with Spark's variant type: ``try_parse_json`` accepts any
JSON (NULL when malformed) and ``schema_of_variant`` tells a JSON integer
from a string, so each field is checked for its JSON type without a Python
round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwash.functions.parsing import parse_decimal
from cardwash.functions.timestamps import repair_timestamp

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
WHOLE_DECIMAL = r"^DECIMAL\([0-9]+,0\)$"


def read_topic(spark: SparkSession, source: str | None = None, kafka_options: dict | None = None,
               files_per_batch: int | None = None) -> DataFrame:
    """Stream of topic records, from Kafka (``kafka_options``) or from files at
    ``source`` (``files_per_batch`` caps the files read per micro-batch)."""
    if kafka_options:
        return spark.readStream.format("kafka").options(**kafka_options).load()
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def value_text(value: Column) -> Column:
    """The value as UTF-8 text, invalid bytes replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def json_integer(v: Column, path: str) -> Column:
    """A JSON integer field as BIGINT; NULL when absent, null, out of range or not an integer."""
    kind = _json_type(v, path)
    integral = kind.isin(INTEGER_TYPES) | kind.rlike(WHOLE_DECIMAL)
    return F.when(integral, F.try_variant_get(v, path, "bigint"))


def json_amount(v: Column, path: str) -> Column:
    """A JSON number, or a string holding a decimal number, as a finite DOUBLE."""
    kind = _json_type(v, path)
    number = F.try_variant_get(v, path, "double")
    text = F.try_variant_get(v, path, "string")
    return (
        F.when(kind.rlike(NUMBER_PATTERN), F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number))
        .when(kind == "STRING", parse_decimal(text))
    )


def json_text(v: Column, path: str) -> Column:
    kind = _json_type(v, path)
    return F.when(kind == "STRING", F.try_variant_get(v, path, "string"))


def is_whole(value: Column, text: Column) -> Column:
    """Whether the bytes are UTF-8 and hold one JSON value alone. The parser stops after the
    first value, so what follows it shows only when the text stands inside an array."""
    inside = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = inside.isNotNull() & F.try_variant_get(inside, "$[1]", "variant").isNull()
    return F.is_valid_utf8(value.cast("string")) & alone & F.regexp_replace(text, r"\s+$", "").endswith("}")


def parse_records(records: DataFrame) -> DataFrame:
    """Record coordinates, the value text, ``usable`` and the parsed fields.

    A message is usable when its value is UTF-8 and nothing but a JSON object with an
    integer ``transaction_id`` (12.0 counts as the integer 12).
    """
    text = value_text(F.col("value"))
    parsed = records.select(
        "topic", "partition", "offset", "timestamp", text.alias("value_text"),
        F.try_parse_json(text).alias("_v"),
        is_whole(F.col("value"), text).alias("_whole"),
    )
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & F.col("_whole"), F.lit(False))
    tid = F.when(is_object, json_integer(v, "$.transaction_id"))
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "value_text",
        tid.isNotNull().alias("usable"),
        tid.alias("transaction_id"),
        F.when(is_object, json_text(v, "$.tx_datetime")).alias("tx_datetime_text"),
        F.when(is_object, json_integer(v, "$.customer_id")).alias("customer_id"),
        F.when(is_object, json_integer(v, "$.terminal_id")).alias("terminal_id"),
        F.when(is_object, json_amount(v, "$.tx_amount")).alias("tx_amount"),
    )


def with_repaired(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("tx_datetime", repair_timestamp(F.col("tx_datetime_text")))
