"""Streaming jobs over the live topic, run to completion over what has arrived.

Each function starts the stream with an ``availableNow`` trigger over the
topic archive in ``data_dir`` (``tx_messages``), waits for it, and returns
the final keyed result from the sinks. In production the same starters run
against Kafka with a processing-time trigger.
"""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwash.operators import features as feats
from cardwash.operators import velocity
from cardwash.plans.cleaning import clean_rows
from cardwash.plans.features import read_snapshots, write_snapshots
from cardwash.schema import CUSTOMER_PROFILE_SCHEMA, GLOBAL_PROFILE_SCHEMA
from cardwash.session import stage, work_dir
from cardwash.sources.stores import path_exists
from cardwash.sources.tables import FILL_DEFAULTS, PROFILE_HISTORY, TX_MESSAGES, read_table, table_path
from cardwash.streaming import jobs, scoring
from cardwash.streaming.topic import read_topic

STREAM_VERSION = "fraud-stream-lr"
STREAM_THRESHOLD = 0.5
#: First and last midnight of the snapshots that the live topic keeps current.
LIVE_SNAPSHOTS = ("2023-09-02", "2023-09-15")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic archive read as a stream (a glob, so the file source sees a folder)."""
    path = table_path(data_dir, TX_MESSAGES)
    return read_topic(spark, path.replace(f"{TX_MESSAGES}.parquet", f"{TX_MESSAGES}*.parquet"))


def _history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    customers = read_table(spark, data_dir, PROFILE_HISTORY).select(*CUSTOMER_PROFILE_SCHEMA.fieldNames())
    overall = read_table(spark, data_dir, FILL_DEFAULTS).select(*GLOBAL_PROFILE_SCHEMA.fieldNames())
    return customers, overall


def run_clean_stream(spark: SparkSession, data_dir: str, root: str, on_batch=None) -> str:
    sink = os.path.join(root, "sink")
    customers, overall = _history(spark, data_dir)
    query = jobs.start_clean_stream(
        topic_records(spark, data_dir), customers, overall, sink, os.path.join(root, "checkpoint"), on_batch=on_batch
    )
    query.awaitTermination()
    return sink


def stream_clean(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live messages parsed, deduplicated by transaction, time-repaired and filled from stored profiles."""
    sink = run_clean_stream(spark, data_dir, root or work_dir(spark, "stream-clean"))
    return jobs.read_clean(spark, sink)


def stream_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live messages that cannot be used, from their own sink."""
    base = root or work_dir(spark, "stream-quarantine")
    sink = os.path.join(base, "quarantine")
    query = jobs.start_quarantine_stream(topic_records(spark, data_dir), sink, os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return spark.read.schema("topic string, partition int, offset bigint, timestamp timestamp, value_text string").parquet(sink)


def history_snapshots(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Daily feature snapshots of the cleaned history (staged; streams look them up per batch).

    ``history`` may be a stored copy of the cleaned rows.
    """
    return stage(feats.feature_snapshot(clean_rows(spark, data_dir) if history is None else history), "stream-snapshots")


def stream_feature_lookup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each cleaned live transaction with its customer's features from the latest snapshot before it."""
    cleaned = stage(stream_clean(spark, data_dir, root), "live-rows")
    looked = scoring.lookup_features(cleaned, scoring.snapshots_for(cleaned, history_snapshots(spark, data_dir)))
    return looked.select("transaction_id", "customer_id", "snapshot_as_of", "count_7d", "mean_amount_7d",
                         "count_30d", "mean_amount_30d")


def stream_score(spark: SparkSession, data_dir: str, root: str | None = None,
                 threshold: float = STREAM_THRESHOLD) -> DataFrame:
    """Score live transactions with a model trained on the history; decisions keyed by transaction.

    A restart under the same ``root`` goes on with the model saved there.
    """
    base = root or work_dir(spark, "stream-score")
    history = stage(clean_rows(spark, data_dir), "filled-rows")
    snapshots = history_snapshots(spark, data_dir, history)
    saved = os.path.join(base, "model")
    if path_exists(spark, os.path.join(base, "checkpoint")):  # the stream starts only after the model is saved
        model = PipelineModel.load(saved)
    else:
        model = scoring.train_stream_model(history, snapshots)
        model.write().overwrite().save(saved)
    decisions = os.path.join(base, "decisions")
    handler = scoring.decision_writer(snapshots, model, STREAM_VERSION, threshold, decisions,
                                      os.path.join(base, "outgoing"), os.path.join(base, "prediction_log"))
    run_clean_stream(spark, data_dir, base, on_batch=handler)
    return jobs.keyed_result(spark, decisions, scoring.DECISION_COLUMNS)


def stream_peak_rate(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Messages per day of the live topic and the busiest second of each day."""
    base = root or work_dir(spark, "stream-rate")
    sink = os.path.join(base, "per_second")
    query = jobs.start_rate_stream(topic_records(spark, data_dir), sink, os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return jobs.read_peak_rate(spark, sink).select("day", "messages", "peak_count", "peak_second")




def stream_late_arrivals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per day of the live topic, how many messages came more than an hour late, and the longest delay."""
    base = root or work_dir(spark, "stream-delays")
    sink = os.path.join(base, "per_day")
    jobs.start_delay_stream(topic_records(spark, data_dir), sink, os.path.join(base, "checkpoint")).awaitTermination()
    return jobs.read_delays(spark, sink)


def stream_feature_refresh(spark: SparkSession, data_dir: str, root: str | None = None, start: str = LIVE_SNAPSHOTS[0],
                           end: str = LIVE_SNAPSHOTS[1]) -> DataFrame:
    """Keep the daily customer snapshots from ``start`` to ``end`` current from the live topic, on top of the cleaned history.

    Each micro-batch rewrites the snapshots that its transactions belong to, however late they come, from the daily
    activity of the history and of all live transactions so far. So neither the cut into batches nor a restart under the same ``root`` matters.
    """
    base = root or work_dir(spark, "stream-features")
    store, clean = os.path.join(base, "customer_daily"), os.path.join(base, "sink", "clean")
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    recent = F.col("_day").between(F.lit(first - timedelta(days=30)), F.lit(last))
    history = stage(feats.daily_activity(clean_rows(spark, data_dir)).where(recent), "daily-activity")
    if not path_exists(spark, os.path.join(store, "_SUCCESS")):
        write_snapshots(feats.snapshots_of_days(history, start, end), store)

    def refresh(rows: DataFrame, batch_id: int) -> None:
        # A transaction whose earlier copy comes later may have moved to another day: both days count.
        stored = rows.sparkSession.read.schema(rows.schema).option("recursiveFileLookup", "true").parquet(clean)
        before = stored.join(rows.where("not is_new").select("transaction_id"), "transaction_id", "left_semi")
        days = rows.select("tx_datetime").union(before.select("tx_datetime")).select(F.to_date("tx_datetime").alias("_day")).where(recent).distinct()
        instants = {r["_day"] + timedelta(days=k) for r in days.collect() for k in range(1, 31)}
        changed = [t for t in sorted(instants) if first <= t <= last]
        if changed:
            live = feats.daily_activity(jobs.read_clean(rows.sparkSession, os.path.join(base, "sink"))).where(recent)
            snapshots = feats.snapshots_of_days(history.unionByName(live), start, end)
            write_snapshots(snapshots.where(F.to_date("as_of").isin(changed)), store)

    run_clean_stream(spark, data_dir, base, on_batch=refresh)
    return read_snapshots(spark, store)


def stream_velocity_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each live transaction with its customer's activity in the hour and day before it, as known when it arrived.

    Each micro-batch writes the features of its transactions to the feature store, and again those of earlier ones that a
    message with an older time stamp changes; the last version counts. So neither the cut into batches nor a restart under
    the same ``root`` matters. Without a customer or a time the features are NULL.
    """
    base = root or work_dir(spark, "stream-velocity")
    store, sink = os.path.join(base, "customer_velocity"), os.path.join(base, "sink")
    history = stage(clean_rows(spark, data_dir).select("customer_id", "tx_datetime", "terminal_id", "tx_amount"), "velocity-history")

    def write_features(rows: DataFrame, batch_id: int) -> None:
        versions = rows.sparkSession.read.schema(rows.schema).option("recursiveFileLookup", "true").parquet(os.path.join(sink, "clean"))
        changed = versions.join(rows.select("transaction_id"), "transaction_id", "left_semi")
        days = stage(velocity.days_reached(changed).select("customer_id", "_day").distinct(), "velocity-days")
        found = velocity.recent_activity(jobs.read_clean(rows.sparkSession, sink), history, days)
        unknown = rows.where("customer_id IS NULL OR tx_datetime IS NULL").select("transaction_id", "customer_id", "tx_datetime")
        found.unionByName(unknown, allowMissingColumns=True).write.mode("overwrite").parquet(os.path.join(store, f"batch={batch_id:012d}"))

    run_clean_stream(spark, data_dir, base, on_batch=write_features)
    columns = ["customer_id", "tx_datetime", *velocity.FEATURES]
    last = F.max_by(F.struct(*columns), "batch").alias("last")
    return spark.read.parquet(store).groupBy("transaction_id").agg(last).select("transaction_id", "last.*")
