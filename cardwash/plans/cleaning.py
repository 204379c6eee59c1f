"""Training cleaning job and the reports over raw and cleaned rows.

Every function takes a session and the folder holding the stored tables
(``{data_dir}/{name}.parquet``) and returns a DataFrame. Reports are lazy;
:func:`clean_training` is the job that writes the monthly dataset and the
profiles, and returns the dataset it wrote.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwash.functions.filekeys import base_name, date_in_name, month_text, normalise_month
from cardwash.functions.timestamps import month_key, repair_timestamp
from cardwash.functions.validity import cents
from cardwash.operators import cleaning as chains
from cardwash.operators import quality
from cardwash.operators.impute import customer_source, fill_stored, global_source
from cardwash.schema import CLEAN_COLUMNS, CUSTOMER_PROFILE_SCHEMA, GLOBAL_PROFILE_SCHEMA, MONTH_COLUMN, SOURCE_FILE
from cardwash.session import work_dir
from cardwash.sources.raw import raw_cells
from cardwash.sources.stores import path_exists, read_monthly, record_in_ledger, storage_signature, write_monthly, write_table
from cardwash.sources.tables import RAW_TRANSACTIONS, read_table, spread, table_path

# Default cutoffs of the time split: train before the first, validation up to
# the second, test from the second on.
TRAIN_END = "2023-07-01 00:00:00"
VALID_END = "2023-08-01 00:00:00"


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw cells, spread over the cores when the table is one small file."""
    return spread(raw_cells(read_table(spark, data_dir, RAW_TRANSACTIONS)))


_STAGED: dict[tuple, tuple[str, DataFrame]] = {}


def staged_profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfilled training rows, staged once so profiles and fill share one deduplication.

    Within a session the staged table is reused by every report over the same
    raw table, as long as the raw table is unchanged (same size, file count
    and modification time) and the staged files are still there.
    """
    source = table_path(data_dir, RAW_TRANSACTIONS)
    key = (spark.sparkContext.applicationId, source, storage_signature(spark, source))
    hit = _STAGED.get(key)
    if hit is not None and path_exists(spark, hit[0]):
        return hit[1]
    path = work_dir(spark, "training-rows")
    chains.profile_rows(raw_table(spark, data_dir)).write.mode("errorifexists").parquet(path)
    rows = spark.read.parquet(path)
    _STAGED[key] = (path, rows)
    return rows


def clean_rows(spark: SparkSession, data_dir: str, with_sources: bool = False, fit_before: str | None = None) -> DataFrame:
    """Rows of the training clean, as the job writes them.

    The unfilled training rows are staged first; everything after is lazy. With
    ``fit_before`` all rows are filled, but from profiles of the rows before that time only.
    """
    raw = raw_table(spark, data_dir)
    rows = staged_profile_rows(spark, data_dir)
    return chains.clean_training(raw, with_sources=with_sources, profile_input=rows, fit_before=fit_before).rows


# --- typed raw rows -----------------------------------------------------------------


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row, typed by the declared schema; bad cells are NULL."""
    return quality.cast_to_schema(raw_table(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw rows without whole-row duplicates."""
    return quality.dedup_rows(quality.cast_to_schema(raw_table(spark, data_dir)))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows with a time text, a customer and both labels."""
    return quality.training_rows(dedup_rows(spark, data_dir))


def repair_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's time text next to its repaired timestamp."""
    raw = raw_table(spark, data_dir)
    return raw.select("transaction_id", SOURCE_FILE, "tx_datetime", repair_timestamp(F.col("tx_datetime")).alias("repaired"))


# --- the training job ---------------------------------------------------------------


@dataclass(frozen=True)
class TrainingOutputs:
    dataset: str
    customer_profile: str
    global_profile: str


def run_training_job(raw: DataFrame, dataset_dir: str, customer_profile_dir: str, global_profile_dir: str,
                     stage_dir: str | None = None, by_file: bool = True,
                     staged_rows: DataFrame | None = None, ledger: tuple[DataFrame, str] | None = None) -> TrainingOutputs:
    """Clean raw rows, store both profiles, and write the monthly dataset.

    The unfilled training rows are staged once as Parquet under the
    checkpoint folder: the profiles read three of their columns and the fill
    reads them all, so the raw text is parsed and deduplicated once, and the
    lineage is cut before the joins. Profiles are written first and the fill
    reads the stored copies, so what later batches fill from is exactly what
    this run used. The dataset is replaced as a whole, in
    the layout that incremental runs add to (``by_file``). ``staged_rows`` may
    pass an already staged copy of the unfilled training rows. ``ledger`` gives the files that were read
    (``key``, ``month_key``) and the ledger that records them as done.
    """
    spark = raw.sparkSession
    if staged_rows is not None:
        rows = staged_rows
    else:
        stage = stage_dir or work_dir(spark, "training-rows")
        chains.profile_rows(raw).write.mode("overwrite").parquet(stage)
        rows = spark.read.parquet(stage)
    fitted = chains.clean_training(raw, profile_input=rows)
    write_table(fitted.customer_profile.select(*CUSTOMER_PROFILE_SCHEMA.fieldNames()), customer_profile_dir)
    write_table(fitted.global_profile.select(*GLOBAL_PROFILE_SCHEMA.fieldNames()).coalesce(1), global_profile_dir)
    customers = spark.read.schema(CUSTOMER_PROFILE_SCHEMA).parquet(customer_profile_dir)
    overall = spark.read.schema(GLOBAL_PROFILE_SCHEMA).parquet(global_profile_dir)
    filled = fill_stored(rows, [customer_source("customer", customers), global_source("global", overall)])
    out = chains.with_month(filled)
    out = out.select(*CLEAN_COLUMNS, SOURCE_FILE) if by_file else out.select(*CLEAN_COLUMNS)
    write_monthly(out, dataset_dir, by_file=by_file, replace_all=True)
    if ledger is not None:
        record_in_ledger(*ledger)
    return TrainingOutputs(dataset_dir, customer_profile_dir, global_profile_dir)


def clean_training(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the training job over the stored raw table; returns the written dataset."""
    root = output_dir or work_dir(spark, "clean-training")
    outputs = run_training_job(
        raw_table(spark, data_dir),
        os.path.join(root, "clean"),
        os.path.join(root, "customer_profile"),
        os.path.join(root, "global_profile"),
        staged_rows=staged_profile_rows(spark, data_dir),
    )
    return read_monthly(spark, outputs.dataset, by_file=True).select(*CLEAN_COLUMNS)


# --- reports over cleaned rows ------------------------------------------------------


def monthly_clean_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and money per month after training cleaning."""
    return clean_rows(spark, data_dir).groupBy(MONTH_COLUMN).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(cents(F.col("tx_amount"))).cast("decimal(18,2)").alias("total_amount"),
    )


def fill_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, how terminals and amounts were filled by the training clean."""
    rows = clean_rows(spark, data_dir, with_sources=True)

    def rows_where(column: str, value: str):
        return F.sum(F.when(F.col(column) == value, 1).otherwise(0)).cast("bigint")

    return rows.groupBy(MONTH_COLUMN).agg(
        F.count(F.lit(1)).alias("row_count"),
        rows_where("terminal_source", "kept").alias("terminal_kept"),
        rows_where("terminal_source", "customer").alias("terminal_from_customer"),
        rows_where("terminal_source", "global").alias("terminal_from_global"),
        rows_where("terminal_source", "unfilled").alias("terminal_unfilled"),
        rows_where("amount_source", "kept").alias("amount_kept"),
        rows_where("amount_source", "customer").alias("amount_from_customer"),
        rows_where("amount_source", "global").alias("amount_from_global"),
        rows_where("amount_source", "unfilled").alias("amount_unfilled"),
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud rows and money per month and fraud scenario."""
    return clean_rows(spark, data_dir).groupBy(MONTH_COLUMN, "tx_fraud_scenario").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(F.col("tx_fraud") == 1, 1).otherwise(0)).cast("bigint").alias("fraud_rows"),
        F.sum(cents(F.col("tx_amount"))).cast("decimal(18,2)").alias("amount"),
    )


def split_by_time(rows: DataFrame, train_end: str = TRAIN_END, valid_end: str = VALID_END) -> DataFrame:
    """Label timed rows train / valid / test by two cutoffs; rows without a time are left out."""
    ts = F.col("tx_datetime")
    split = (
        F.when(ts < F.to_timestamp(F.lit(train_end)), F.lit("train"))
        .when(ts < F.to_timestamp(F.lit(valid_end)), F.lit("valid"))
        .otherwise(F.lit("test"))
    )
    return rows.where(ts.isNotNull()).withColumn("split", split)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with their train, validation or test split."""
    return split_by_time(clean_rows(spark, data_dir))


def peak_transaction_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: rows, the busiest whole second and its count.

    Rows are first counted per second (map-side combined), so a day is at
    most 86,400 rows in the per-day ranking however busy it is.
    """
    per_second = (
        clean_rows(spark, data_dir)
        .where(F.col("tx_datetime").isNotNull())
        .groupBy(F.date_trunc("second", F.col("tx_datetime")).alias("second"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("day", F.to_date("second"))
    )
    return busiest_second(per_second, "day", "second", "n").select(
        "day", F.col("total").alias("day_count"), F.col("peak").alias("peak_count"), F.col("second").alias("peak_second")
    )


def busiest_second(per_second: DataFrame, day: str, second: str, count: str) -> DataFrame:
    """Per day, the day total, the largest per-second count, and the earliest second with it."""
    w = Window.partitionBy(day).orderBy(F.col(count).desc(), F.col(second).asc())
    totals = per_second.groupBy(day).agg(F.sum(count).cast("bigint").alias("total"))
    best = (
        per_second.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(day, second, F.col(count).cast("bigint").alias("peak"))
    )
    return totals.join(best, day)


# --- reports over raw rows ----------------------------------------------------------


def invalid_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: duplicates, stray headers and invalid cells."""
    return quality.invalid_value_report(raw_table(spark, data_dir))


def training_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw rows deduplication and each training filter remove."""
    return quality.training_drop_report(quality.cast_to_schema(raw_table(spark, data_dir)))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids seen with differing contents."""
    return quality.duplicate_id_conflicts(quality.cast_to_schema(raw_table(spark, data_dir)))


def cross_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose repaired time lies in another month than their file's month key."""
    raw = raw_table(spark, data_dir)
    repaired = repair_timestamp(F.col("tx_datetime"))
    rows = raw.select(
        F.col("transaction_id"),
        F.col(SOURCE_FILE),
        normalise_month(month_text(base_name(F.col(SOURCE_FILE)))).alias("file_month"),
        month_key(repaired).alias("row_month"),
        repaired.alias("repaired"),
    )
    return rows.where(F.col("file_month") != F.col("row_month"))  # not true either where one is NULL


def late_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dated raw file: rows, rows older than the file's date, and the largest lag in days."""
    raw = raw_table(spark, data_dir)
    day = F.to_date(repair_timestamp(F.col("tx_datetime")))
    rows = raw.select(
        F.col(SOURCE_FILE), date_in_name(base_name(F.col(SOURCE_FILE))).alias("file_date"), day.alias("row_date")
    ).where(F.col("file_date").isNotNull())
    late = F.col("row_date") < F.col("file_date")
    return rows.groupBy(SOURCE_FILE, "file_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max(F.when(late, F.datediff(F.col("file_date"), F.col("row_date")))).cast("int").alias("max_days_late"),
    )
