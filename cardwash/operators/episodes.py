"""Runs of fraud on a card: when somebody noticed, and what stopping the card then would have saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwash.functions.validity import cents
from cardwash.operators.monitoring import verdict_label
from cardwash.session import stage

DAY_MICROS = 86400 * 1_000_000


def fraud_episodes(clean: DataFrame, log: DataFrame, feedback: DataFrame, days: int = 7) -> DataFrame:
    """One row per customer and run of frauds that are at most ``days`` (one at least) apart.

    Frauds of one day always belong together, so only days are put in order, however many rows a customer has.
    """
    scored = log.groupBy("transaction_id").agg(
        F.min(F.when(F.col("decision") == 1, F.col("scored_at"))).alias("model_at"),
        F.max(F.struct("scored_at", "request_id", "decision"))["decision"].alias("decision"))
    reported = feedback.where(verdict_label(F.col("verdict")) == 1).groupBy("transaction_id").agg(F.min("received_at").alias("customer_at"))
    frauds = stage(
        clean.where("tx_fraud = 1").dropna(subset=["customer_id", "tx_datetime"])
        .select("transaction_id", "customer_id", "tx_datetime", F.to_date("tx_datetime").alias("day"), cents(F.col("tx_amount")).alias("amount"))
        .join(scored, "transaction_id", "left").join(reported, "transaction_id", "left")
        .withColumn("lost", F.coalesce(F.col("decision") != 1, F.lit(True))), "frauds")

    in_order = Window.partitionBy("customer_id").orderBy("day")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(F.coalesce(gap > days * DAY_MICROS, F.lit(True)), F.col("first"))
    starts = (
        frauds.groupBy("customer_id", "day").agg(F.min("tx_datetime").alias("first"), F.max("tx_datetime").alias("last"))
        .withColumn("begins", begins).select("customer_id", "day", F.max("begins").over(in_order).alias("started_at")))
    rows = frauds.join(starts, ["customer_id", "day"])

    episode, zero = ["customer_id", "started_at"], F.lit(0).cast("decimal(18,2)")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("amount"))).cast("decimal(18,2)"), zero)
    found = rows.groupBy(*episode).agg(
        F.max("tx_datetime").alias("ended_at"), F.count(F.lit(1)).alias("fraud_tx"), F.min("model_at").alias("model_at"),
        F.min("customer_at").alias("customer_at"), total(F.col("lost")).alias("lost_amount"),
    ).withColumn("noticed_at", F.least("model_at", "customer_at"))
    late = rows.join(found.where("noticed_at IS NOT NULL").select(*episode, "noticed_at"), episode).where("lost AND tx_datetime > noticed_at")
    avoidable = late.groupBy(*episode).agg(total(F.lit(True)).alias("avoidable_amount"))
    return found.join(avoidable, episode, "left").select(
        *episode, "ended_at", "fraud_tx", "noticed_at",
        F.when(F.col("model_at") == F.col("noticed_at"), "model").when(F.col("noticed_at").isNotNull(), "customer").alias("noticed_by"),
        "lost_amount", F.coalesce("avoidable_amount", zero).alias("avoidable_amount"))
