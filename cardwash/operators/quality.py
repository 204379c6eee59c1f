"""Typing, deduplication, training filters and data-quality reports of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwash.functions.parsing import cast_text
from cardwash.functions.timestamps import repair_timestamp
from cardwash.functions.validity import invalid_amount, invalid_terminal
from cardwash.schema import DATA_COLUMNS, LABEL_COLUMNS, SOURCE_FILE, TRANSACTION_SCHEMA, as_struct

# The text a stray header line carries in its time column.
HEADER_TIME_TEXT = "tx_datetime"


def cast_to_schema(raw: DataFrame, schema: T.StructType | str = TRANSACTION_SCHEMA) -> DataFrame:
    """Type every declared column in one projection; a bad cell becomes NULL.

    Columns that are not declared (such as ``source_file``) pass through as
    they are; a declared column missing from the input is an error.
    """
    declared = as_struct(schema)
    missing = [f.name for f in declared.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    typed = {f.name: cast_text(F.col(f.name), f.dataType).alias(f.name) for f in declared.fields}
    return raw.select(*[typed.get(c, F.col(c)) for c in raw.columns])


def dedup_rows(typed: DataFrame, data_columns: list[str] | None = None) -> DataFrame:
    """Drop whole-row duplicates over the data columns as typed.

    NULL equals NULL; ``source_file`` is not part of the key and the smallest
    one among the copies is kept. One hash aggregation, with map-side
    combining, so repeated copies are folded before they cross the network.
    """
    keys = data_columns or [c for c in DATA_COLUMNS if c in typed.columns]
    extra = [c for c in typed.columns if c not in keys]
    aggs = [F.min(c).alias(c) for c in extra]
    if not aggs:
        return typed.dropDuplicates(keys)
    return typed.groupBy(*keys).agg(*aggs).select(*typed.columns)


def training_rows(deduped: DataFrame) -> DataFrame:
    """Keep rows with a time text, a customer and every label column present."""
    required = ["tx_datetime", "customer_id"] + [c for c in LABEL_COLUMNS if c in deduped.columns]
    return deduped.dropna(subset=required)


def with_repaired_time(df: DataFrame, source: str = "tx_datetime", target: str = "tx_datetime") -> DataFrame:
    """Replace (or add) the repaired timestamp of the time text."""
    return df.withColumn(target, repair_timestamp(F.col(source)))


def invalid_value_report(raw: DataFrame) -> DataFrame:
    """Per raw file: rows, duplicate rows, stray headers and invalid cells.

    Duplicates are counted over the raw text of the nine data columns within a
    file. Cells are judged and summed where they are read; only a digest of each
    row is sent on, to count the distinct ones.
    """
    cell = lambda c: F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
    digest = F.unhex(F.sha2(F.concat(*map(cell, DATA_COLUMNS)), 256))
    distinct = raw.select(SOURCE_FILE, digest.alias("_digest")).distinct().groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("_distinct"))
    repaired = repair_timestamp(F.col("tx_datetime"))

    def rows_where(flag):
        return F.sum(F.when(flag, 1).otherwise(0)).cast("bigint")

    counts = cast_to_schema(raw).groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("row_count"),
        rows_where(F.col("tx_datetime") == F.lit(HEADER_TIME_TEXT)).alias("header_rows"),
        rows_where(F.col("customer_id").isNull()).alias("null_customer"),
        rows_where(repaired.isNull()).alias("bad_timestamp"),
        rows_where(invalid_terminal(F.col("terminal_id"))).alias("invalid_terminal"),
        rows_where(invalid_amount(F.col("tx_amount"))).alias("invalid_amount"),
        rows_where(F.col("tx_fraud").isNull() | F.col("tx_fraud_scenario").isNull()).alias("missing_label"),
    )
    return counts.join(distinct, SOURCE_FILE).select(
        SOURCE_FILE, "row_count", (F.col("row_count") - F.col("_distinct")).alias("duplicate_rows"), "header_rows", "null_customer",
        "bad_timestamp", "invalid_terminal", "invalid_amount", "missing_label")


def training_drop_report(typed: DataFrame) -> DataFrame:
    """One row: raw rows, duplicates removed, each missing-value class, rows kept."""
    grouped = typed.groupBy(*DATA_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))

    def rows_where(flag):
        return F.sum(F.when(flag, 1).otherwise(0)).cast("bigint")

    kept = (
        F.col("tx_datetime").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("tx_fraud").isNotNull()
        & F.col("tx_fraud_scenario").isNotNull()
    )
    return grouped.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum("copies") - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("duplicates_removed"),
        F.coalesce(rows_where(F.col("tx_datetime").isNull()), F.lit(0)).cast("bigint").alias("null_time_text"),
        F.coalesce(rows_where(F.col("customer_id").isNull()), F.lit(0)).cast("bigint").alias("null_customer"),
        F.coalesce(rows_where(F.col("tx_fraud").isNull()), F.lit(0)).cast("bigint").alias("null_fraud"),
        F.coalesce(rows_where(F.col("tx_fraud_scenario").isNull()), F.lit(0)).cast("bigint").alias("null_scenario"),
        F.coalesce(rows_where(kept), F.lit(0)).cast("bigint").alias("kept_rows"),
    )


def duplicate_id_conflicts(typed: DataFrame) -> DataFrame:
    """Transaction ids that occur with more than one distinct content."""
    others = [c for c in DATA_COLUMNS if c != "transaction_id"]
    versions = (
        typed.where(F.col("transaction_id").isNotNull())
        .groupBy(*DATA_COLUMNS, SOURCE_FILE)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.count_distinct(F.struct(*others)).alias("versions"),
            F.sum("copies").cast("bigint").alias("copies"),
            F.count_distinct(SOURCE_FILE).alias("files"),
        )
        .where(F.col("versions") > 1)
        .select(
            "transaction_id",
            F.col("versions").cast("bigint"),
            "copies",
            F.col("files").cast("bigint"),
        )
    )
