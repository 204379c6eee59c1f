"""Tables stored as Parquet under one data folder, ``{data_dir}/{name}.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwash.session import apply_job_settings, deal_widely
from cardwash.sources.stores import storage_signature

RAW_TRANSACTIONS = "raw_transactions"
BUCKET_OBJECTS = "bucket_objects"
PROFILE_HISTORY = "profile_history"
FILL_DEFAULTS = "fill_defaults"
PREDICTION_LOG = "prediction_log"
FEEDBACK = "feedback"
TX_MESSAGES = "tx_messages"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table. Jobs read through here, so the session gets the
    settings they rely on (UTC wall clock, ANSI casts, adaptive execution, and
    shuffle partitions enough for the table).

    Times stored without a zone (``TIMESTAMP_NTZ``) are read as ``TIMESTAMP``
    under the session's UTC zone, so every job sees one timestamp type.
    """
    apply_job_settings(spark)
    path = table_path(data_dir, name)
    deal_widely(spark, storage_signature(spark, path)[0])
    df = spark.read.parquet(path)
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(*[
        F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ])


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session's parallelism.

    A small table stored as one file (one row group) is read by one task, so
    parsing its text would run on one core. Large inputs have many splits and
    are returned as they are, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
