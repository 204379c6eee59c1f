"""Reports over the prediction log and customer feedback."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwash.operators import backtests, calibration
from cardwash.operators import monitoring as mon
from cardwash.plans.cleaning import TRAIN_END, clean_rows
from cardwash.session import work_dir
from cardwash.sources.stores import read_versioned, write_versioned
from cardwash.sources.tables import FEEDBACK, PREDICTION_LOG, read_table

LABEL_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("tx_fraud", T.IntegerType()),
        T.StructField("feedback_label", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("feedback_at", T.TimestampType()),
        T.StructField("feedback_count", T.LongType()),
    ]
)


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PREDICTION_LOG)


def labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.labeled_predictions(prediction_log(spark, data_dir), clean_rows(spark, data_dir))


def labeled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores with the cleaned label of their transaction."""
    return labeled(spark, data_dir)


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent logged scoring of each transaction."""
    return mon.latest_prediction(prediction_log(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and class-ratio weights per model version."""
    return mon.class_weights(labeled(spark, data_dir))


def focal_loss(spark: SparkSession, data_dir: str, gamma: float = 2.0) -> DataFrame:
    """Class-weighted focal loss and log loss of logged scores per model version."""
    return mon.focal_loss(labeled(spark, data_dir), gamma)


def model_drift(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """Each day's score deciles per model version, against the version's training period."""
    return mon.model_drift(prediction_log(spark, data_dir), train_end)


def auc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and PR AUC of logged scores per model version."""
    return mon.auc_metrics(labeled(spark, data_dir))


def confusion_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and business rates at every candidate threshold."""
    return mon.confusion_by_threshold(labeled(spark, data_dir))


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version, the threshold meeting both targets with the fewest blocks."""
    return mon.select_threshold(mon.confusion_by_threshold(labeled(spark, data_dir)))


def threshold_backtest(spark: SparkSession, data_dir: str, cap: float = mon.MONTHLY_LOSS_CAP) -> DataFrame:
    """Whether thresholds chosen on past months met the business targets in the month that followed."""
    labels = mon.transaction_labels(clean_rows(spark, data_dir))
    requests = mon.distinct_requests(prediction_log(spark, data_dir)).join(labels, "transaction_id")
    return backtests.threshold_backtest(requests, cap=cap)


def score_calibration(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fraud probability behind each range of a model version's scores, stored for scoring jobs.

    ``calibration.with_probability`` applies the stored table to scored rows.
    """
    store = store_dir or os.path.join(work_dir(spark, "calibration"), "calibration")
    return spark.read.parquet(write_versioned(calibration.score_calibration(labeled(spark, data_dir)), store))


def _decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.decisions_by_month(clean_rows(spark, data_dir), mon.latest_prediction(prediction_log(spark, data_dir)))


def monthly_fraud_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money lost per month to fraud the deployed model let through."""
    return mon.monthly_fraud_loss(_decisions(spark, data_dir))


def monthly_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly check of deployed decisions against the three business targets."""
    return mon.monthly_targets(_decisions(spark, data_dir))


def scoring_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily latency percentiles of real-time scoring per model version."""
    return mon.latency_percentiles(prediction_log(spark, data_dir))


def upsert_labels(spark: SparkSession, table_dir: str, merged: DataFrame) -> DataFrame:
    """Upsert merged labels into the label table keyed by transaction id; returns the new table.

    Rows of ``merged`` replace stored rows with the same id; other stored rows
    stay. The result is written as the table's next version, so a rerun with
    the same feedback writes an equal table.
    """
    current = read_versioned(spark, table_dir, LABEL_TABLE_SCHEMA)
    new = merged.select(F.col("transaction_id").alias("_id"))
    kept = current.join(new, current.transaction_id.eqNullSafe(new["_id"]), "left_anti")  # also rows without an id
    table = kept.unionByName(merged.select(*LABEL_TABLE_SCHEMA.fieldNames()))
    path = write_versioned(table, table_dir)
    return spark.read.schema(LABEL_TABLE_SCHEMA).parquet(path)


def merge_feedback(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge customer feedback into transaction labels and upsert the label table."""
    merged = mon.merge_feedback(clean_rows(spark, data_dir), read_table(spark, data_dir, FEEDBACK))
    table = table_dir or os.path.join(work_dir(spark, "labels"), "labels")
    return upsert_labels(spark, table, merged)


def feedback_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, how customer feedback judged the deployed decisions."""
    clean = clean_rows(spark, data_dir)
    merged = mon.merge_feedback(clean, read_table(spark, data_dir, FEEDBACK))
    latest = mon.latest_prediction(prediction_log(spark, data_dir))
    return mon.feedback_outcomes(clean, merged, latest)

