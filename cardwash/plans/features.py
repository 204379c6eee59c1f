"""Transaction features and the feature store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwash.operators import cleaning as chains
from cardwash.operators import features as feats
from cardwash.operators.monitoring import distinct_requests, latest_verdicts
from cardwash.plans.cleaning import VALID_END, clean_rows, raw_table, staged_profile_rows
from cardwash.session import stage, work_dir
from cardwash.sources.tables import FEEDBACK, PREDICTION_LOG, read_table

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("count_7d", T.LongType()),
        T.StructField("mean_amount_7d", T.DoubleType()),
        T.StructField("count_30d", T.LongType()),
        T.StructField("mean_amount_30d", T.DoubleType()),
        T.StructField("last_tx_at", T.TimestampType()),
        T.StructField("as_of", T.TimestampType()),
    ]
)
SNAPSHOT_COLUMNS = ["as_of", "customer_id", "count_7d", "mean_amount_7d", "count_30d", "mean_amount_30d", "last_tx_at"]


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time of day, weekday and trailing customer and terminal activity per clean row."""
    # The filled rows feed three branches, so they are written once.
    return feats.build_features(stage(clean_rows(spark, data_dir), "filled-rows"))


def retraining_set(spark: SparkSession, data_dir: str, cutoff: str = VALID_END, output_dir: str | None = None) -> DataFrame:
    """Features and labels for retraining, with nothing in them that was unknown at ``cutoff``.

    Rows, fill profiles and feedback end before the cutoff. ``term_fraud_30d`` counts a terminal's frauds from 37 to 7 days before
    the row, as fraud becomes known late. Written under ``cutoff=...``; a rerun replaces only that cutoff.
    """
    before = lambda c: F.col(c) < F.to_timestamp(F.lit(cutoff))
    known = staged_profile_rows(spark, data_dir).where(before("tx_datetime"))
    rows = chains.clean_training(raw_table(spark, data_dir), profile_input=known).rows
    verdicts = latest_verdicts(read_table(spark, data_dir, FEEDBACK).where(before("received_at"))).select("transaction_id", "feedback_label")
    # Labels are joined to the narrow rows: with their features, rows are several times as wide.
    labelled = (
        rows.select("transaction_id", "customer_id", "terminal_id", "tx_datetime", "tx_amount", "tx_fraud")
        .join(verdicts, "transaction_id", "left").withColumn("label", F.coalesce("feedback_label", "tx_fraud")).drop("feedback_label")
    )
    table = feats.build_features(stage(labelled, "labelled-rows"), keep=["label"], with_frauds=True)
    columns = ["transaction_id", "customer_id", "terminal_id", "tx_datetime", "tx_amount", *feats.feature_columns(), "term_fraud_30d", "label"]
    path = output_dir or work_dir(spark, "retraining-sets")
    part = os.path.join(path, f"cutoff={cutoff[:10]}T{cutoff[11:].replace(':', '')}")
    table.select(*columns).write.mode("overwrite").parquet(part)
    return spark.read.parquet(part)


def write_snapshots(snapshots: DataFrame, store_dir: str) -> None:
    """Write snapshots partitioned by ``as_of``; rewriting an instant replaces only that snapshot."""
    (
        snapshots.hint("rebalance", "as_of")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(store_dir)
    )


def read_snapshots(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).option("basePath", store_dir).parquet(store_dir).select(*SNAPSHOT_COLUMNS)


def feature_snapshot(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Daily snapshots of each active customer's recent activity, written to the feature store."""
    store = store_dir or os.path.join(work_dir(spark, "feature-store"), "customer_daily")
    write_snapshots(feats.feature_snapshot(clean_rows(spark, data_dir)), store)
    return read_snapshots(spark, store)


def feature_asof_lookup(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each scoring request with the customer's features from the latest snapshot before it."""
    snapshots = read_snapshots(spark, store_dir) if store_dir else feats.feature_snapshot(clean_rows(spark, data_dir))
    requests = distinct_requests(read_table(spark, data_dir, PREDICTION_LOG)).select(
        "request_id", "transaction_id", "customer_id", "scored_at"
    )
    return feats.attach_snapshot(requests, snapshots, "scored_at")

