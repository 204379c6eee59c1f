"""Fill profiles fitted on the training rows, and the refresh of the stored profile."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwash.functions.filekeys import base_name, month_text, normalise_month
from cardwash.functions.validity import valid_amount, valid_terminal
from cardwash.operators import backtests
from cardwash.operators import profiles as stats
from cardwash.operators.quality import cast_to_schema
from cardwash.plans.cleaning import staged_profile_rows
from cardwash.plans.incremental import read_new_files
from cardwash.schema import CUSTOMER_PROFILE_SCHEMA, SOURCE_FILE
from cardwash.session import stage, work_dir
from cardwash.sources.stores import read_versioned, write_versioned
from cardwash.sources.tables import PROFILE_HISTORY, read_table


def customer_terminal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per customer and valid terminal in the training rows."""
    return stats.customer_terminal_counts(staged_profile_rows(spark, data_dir))


def customer_modal_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most used terminal, when used more than once."""
    return stats.customer_modal_terminal(stats.customer_terminal_counts(staged_profile_rows(spark, data_dir)))


def global_modal_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most used valid terminal over all training rows."""
    return stats.global_modal_terminal(staged_profile_rows(spark, data_dir))


def customer_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer mean and sketch median (accuracy 1/10,000) of valid amounts."""
    return stats.customer_amount_stats(staged_profile_rows(spark, data_dir))


def global_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sketch median (1% rank error) of all valid amounts."""
    return stats.global_amount_stats(staged_profile_rows(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer fill profile with exact lower medians."""
    return stats.customer_profile(staged_profile_rows(spark, data_dir))


def global_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row global fill profile with an exact lower median."""
    return stats.global_profile(staged_profile_rows(spark, data_dir))


def merge_profiles(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert: a customer in ``fresh`` takes all its values from there, NULLs
    included; a customer only in ``stored`` keeps its row."""
    cols = ["average_amount", "median_amount", "terminal_id"]
    new = fresh.select("customer_id", *[F.col(c).alias(f"new_{c}") for c in cols], F.lit(True).alias("_in_new"))
    merged = stored.select("customer_id", *cols).join(new, "customer_id", "full")
    from_new = F.coalesce(F.col("_in_new"), F.lit(False))
    return merged.select(
        "customer_id",
        *[F.when(from_new, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in cols],
        from_new.alias("from_new"),
    )


def refresh_store(spark: SparkSession, store_dir: str, fresh: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Write the merged profile as the next version of the store; returns it.

    ``seed`` is the stored profile to start from when the store has no
    version yet. Rerunning with the same inputs writes an equal table.
    """
    current = read_versioned(spark, store_dir, CUSTOMER_PROFILE_SCHEMA)
    if seed is not None and current.isEmpty():
        current = seed
    merged = merge_profiles(current, fresh)
    path = write_versioned(merged, store_dir)
    return spark.read.parquet(path)


def refresh_profile_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the profile of a new training run into the stored profile."""
    store = store_dir or os.path.join(work_dir(spark, "profile-store"), "customer_profile")
    fresh = stats.customer_profile(staged_profile_rows(spark, data_dir))
    history = read_table(spark, data_dir, PROFILE_HISTORY)
    return refresh_store(spark, store, fresh, seed=history.select(*CUSTOMER_PROFILE_SCHEMA.fieldNames()))


def fill_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of new raw files, how far customers' medians and modal terminals have moved from the stored profile."""
    rows = cast_to_schema(read_new_files(spark, data_dir)).where(F.col("customer_id").isNotNull())
    month = normalise_month(month_text(base_name(F.col(SOURCE_FILE))))
    stored = read_table(spark, data_dir, PROFILE_HISTORY).select(
        F.col("customer_id").alias("known"), F.col("median_amount").alias("old_median"), F.col("terminal_id").alias("old_terminal"))
    # A customer of each month counts as a customer of its own, so one pass fits the profiles of all months.
    by_month = stage(rows.select(F.struct(month.alias("month_key"), "customer_id").alias("customer_id"), "terminal_id", "tx_amount"), "new-rows")
    seen = stats.customer_profile(by_month).select("customer_id.*", "median_amount", "terminal_id").join(stored, F.col("customer_id") == F.col("known"), "left")
    change = F.when(valid_amount(F.col("median_amount")) & valid_amount(F.col("old_median")), F.col("median_amount") / F.col("old_median") - 1)
    moved = F.when(valid_terminal(F.col("terminal_id")) & valid_terminal(F.col("old_terminal")), (F.col("terminal_id") != F.col("old_terminal")).cast("int"))
    found = seen.groupBy("month_key").agg(
        F.count(F.lit(1)).alias("batch_customers"), F.count("known").alias("known_customers"),
        F.count(change).alias("medians_compared"), F.avg(change).alias("mean_change"), F.avg(F.abs(change)).alias("mean_abs_change"),
        F.count(moved).alias("terminals_compared"), F.coalesce(F.sum(moved), F.lit(0)).alias("terminals_changed"))
    months = read_new_files(spark, data_dir).select(month.alias("month_key")).distinct()
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return months.join(found, "month_key", "left").select(
        "month_key", zero("batch_customers"), zero("known_customers"), zero("medians_compared"), "mean_change", "mean_abs_change",
        zero("terminals_compared"), zero("terminals_changed"))


def fill_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, how well profiles of earlier months guess its known terminals and amounts."""
    return backtests.fill_backtest(staged_profile_rows(spark, data_dir))
