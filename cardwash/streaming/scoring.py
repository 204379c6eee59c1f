"""Scoring live transactions.

Range windows cannot run on a stream, so the live model uses what is known at
scoring time: the transaction's amount and time of day, and the customer's
features from the latest daily feature-store snapshot at or before the
transaction. The same lookup labels the history it is trained on, so training
and scoring see features built the same way and never from later rows.

Each micro-batch's decisions go to the outgoing topic keyed by transaction id
(Kafka when options are given, else files) and to the prediction log; both
are written under the batch id with overwrite, so a replay rewrites rather
than repeats them. A transaction is decided once, when it first comes: an earlier
copy that arrives later corrects the cleaned row, not the decision.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwash.operators import models as ml
from cardwash.operators.features import attach_snapshot, snapshot_instant
from cardwash.session import stage

STREAM_FEATURES = ["tx_amount", "hour", "weekday", "count_7d", "mean_amount_7d", "count_30d", "mean_amount_30d"]
DECISION_COLUMNS = ["transaction_id", "customer_id", "tx_datetime", "tx_amount", "model_version", "score",
                    "threshold", "decision"]


def snapshots_for(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The snapshots that stored live ``rows`` look up: those of a few days, so a lookup need not shuffle all the others."""
    instants = rows.select(snapshot_instant(F.coalesce("tx_datetime", "received_at")).alias("as_of")).distinct().dropna().collect()
    return snapshots.where(F.col("as_of").isin([r["as_of"] for r in instants]))


def lookup_features(rows: DataFrame, snapshots: DataFrame, instant: Column | None = None) -> DataFrame:
    """Rows with snapshot features as of their instant (time, else arrival) and time-of-day fields."""
    at = instant if instant is not None else F.coalesce(F.col("tx_datetime"), F.col("received_at"))
    keyed = rows.withColumn("_instant", at)
    out = attach_snapshot(keyed, snapshots, "_instant")
    return out.withColumn("hour", F.hour("_instant")).withColumn("weekday", F.weekday("_instant") + 1)


def train_stream_model(history: DataFrame, snapshots: DataFrame) -> PipelineModel:
    """Class-weighted model on the scoring-time features of the cleaned history (staged: the fit reads them several times)."""
    known = history.where(F.col("tx_datetime").isNotNull()).select("customer_id", "tx_datetime", "tx_amount", F.col("tx_fraud").cast("int").alias("label"))
    rows = lookup_features(known, snapshots, F.col("tx_datetime")).select("label", *STREAM_FEATURES)
    return ml.fit_baseline(stage(rows, "stream-training"), columns=STREAM_FEATURES)


def score(rows: DataFrame, snapshots: DataFrame, model: PipelineModel, version: str, threshold: float) -> DataFrame:
    feats = lookup_features(rows, snapshots)
    scored = ml.score_rows(model, feats, columns=STREAM_FEATURES)
    return scored.select(
        *[c for c in rows.columns],
        F.lit(version).alias("model_version"),
        "score",
        F.lit(float(threshold)).alias("threshold"),
        (F.col("score") >= F.lit(float(threshold))).cast("int").alias("decision"),
    )


def decision_writer(snapshots: DataFrame, model: PipelineModel, version: str, threshold: float,
                    decisions_dir: str, outgoing_dir: str, log_dir: str,
                    kafka_options: dict | None = None) -> Callable[[DataFrame, int], None]:
    """A per-batch handler that scores cleaned rows and writes decisions, topic and log."""

    def handle(rows: DataFrame, batch_id: int) -> None:
        folder = f"batch={batch_id:012d}"
        path = os.path.join(decisions_dir, folder)
        undecided = rows.where("is_new").drop("is_new")
        score(undecided, snapshots_for(undecided, snapshots), model, version, threshold).write.mode("overwrite").parquet(path)
        scored = rows.sparkSession.read.parquet(path)
        message = scored.select(
            F.col("transaction_id").cast("string").alias("key"),
            F.to_json(F.struct(*DECISION_COLUMNS)).alias("value"),
        )
        if kafka_options:
            message.write.format("kafka").options(**kafka_options).save()
        else:
            message.write.mode("overwrite").parquet(os.path.join(outgoing_dir, folder))
        identity = F.concat_ws("|", F.lit(version), F.col("transaction_id").cast("string"),
                               F.col("received_at").cast("string"))
        scored.select(
            F.sha2(identity, 256).alias("request_id"),
            "transaction_id",
            "customer_id",
            F.current_timestamp().alias("scored_at"),
            "model_version",
            "score",
            "threshold",
            "decision",
            ((F.unix_micros(F.current_timestamp()) - F.unix_micros("received_at")) / 1000).try_cast("int").alias("latency_ms"),
        ).write.mode("overwrite").parquet(os.path.join(log_dir, folder))

    return handle

