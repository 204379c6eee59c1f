"""Sinks and stores: the monthly clean dataset, profile tables, versioned
tables for upserts, and the ledger of processed raw files.

Object stores have no atomic rename, so a table that is replaced as a whole
(the profile store, the label table) is written as a new numbered version
folder next to the old ones; readers take the newest version that finished
(it has a ``_SUCCESS`` marker). A job that stops half way leaves an
unfinished folder that nobody reads, and a rerun writes the next version.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwash.schema import CLEAN_SCHEMA, MONTH_COLUMN, SOURCE_FILE

VERSION_PREFIX = "version="
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("month_key", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
    ]
)
# States of a file in the ledger: its rows are being written, or all are there.
STARTED, DONE = "started", "done"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def storage_signature(spark: SparkSession, path: str) -> tuple:
    """(bytes, files, modification time) of a file or folder, to tell whether it changed."""
    fs, jpath = _fs(spark, path)
    summary = fs.getContentSummary(jpath)
    return int(summary.getLength()), int(summary.getFileCount()), int(fs.getFileStatus(jpath).getModificationTime())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def write_monthly(df: DataFrame, path: str, by_file: bool = False, replace_all: bool = True) -> None:
    """Write clean rows partitioned by month (and by source file with ``by_file``).

    ``replace_all`` replaces the whole dataset; otherwise only the partitions
    present in ``df`` are overwritten and all others keep their contents.

    Months are few, so the monthly layout is written straight from the
    producing tasks (each writes at most one file per month, after a local
    sort) with no extra shuffle. The per-file layout of incremental batches
    has many more partitions, so a rebalance on them first keeps files near
    the advisory size without sending a whole partition to one task.
    """
    parts = [MONTH_COLUMN, SOURCE_FILE] if by_file else [MONTH_COLUMN]
    out = df.hint("rebalance", *parts) if by_file else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_monthly(spark: SparkSession, path: str, by_file: bool = False) -> DataFrame:
    """Read the monthly dataset with its declared schema (no type inference of
    partition values)."""
    fields = list(CLEAN_SCHEMA.fields)
    if by_file:
        fields.append(T.StructField(SOURCE_FILE, T.StringType()))
    return spark.read.schema(T.StructType(fields)).option("basePath", path).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    found = []
    for name in list_children(spark, table_dir):
        m = re.fullmatch(re.escape(VERSION_PREFIX) + r"(\d+)", name)
        if m and path_exists(spark, os.path.join(table_dir, name, "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = _versions(spark, table_dir)
    if not versions:
        return None
    return os.path.join(table_dir, f"{VERSION_PREFIX}{versions[-1]:08d}")


def read_versioned(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Newest finished version of a versioned table; empty with ``schema`` if none."""
    path = latest_version_path(spark, table_dir)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_versioned(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of a versioned table; returns its path."""
    spark = df.sparkSession
    taken = []
    for name in list_children(spark, table_dir):
        m = re.fullmatch(re.escape(VERSION_PREFIX) + r"(\d+)", name)
        if m:
            taken.append(int(m.group(1)))
    path = os.path.join(table_dir, f"{VERSION_PREFIX}{(max(taken) + 1 if taken else 1):08d}")
    df.write.mode("errorifexists").parquet(path)
    return path


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Raw files with their ``state``; empty when the ledger does not exist yet.

    A file that was started but is not done was hit by a stop: its output may be incomplete.
    """
    if not path_exists(spark, ledger_dir):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir).fillna(DONE, "state")


def record_in_ledger(files: DataFrame, ledger_dir: str, state: str = DONE) -> None:
    """Append files (``key``, ``month_key``): as started before their rows are written, as done after."""
    (
        files.select("key", "month_key", F.current_timestamp().alias("processed_at"), F.lit(state).alias("state"))
        .coalesce(1)
        .write.mode("append")
        .parquet(ledger_dir)
    )
