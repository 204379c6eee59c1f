"""Structured Streaming jobs over the live transaction topic.

Cleaning (``start_clean_stream``)
    Usable messages are reduced to the earliest copy of each transaction id
    by (timestamp, partition, offset) with a streaming aggregation in update
    mode; state is one small row per transaction id. Each micro-batch of
    updated transactions is filled from the stored profiles only (so a row
    depends on nothing but itself and the stored profiles, never on batch
    boundaries), optionally scored, and written under a folder named by the
    batch id with overwrite, so a replay after a restart rewrites the same
    files instead of adding copies. The keyed result is the earliest row per
    transaction over all batch folders.

Quarantine (``start_quarantine_stream``)
    Unusable messages go to their own file sink (exactly-once with its
    checkpoint).

Arrival rate (``start_rate_stream``)
    Messages counted per whole second in update mode; the per-day peak is a
    small batch query over the per-second counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwash.functions.timestamps import month_key
from cardwash.operators.impute import customer_source, fill_invalid, global_source
from cardwash.streaming.topic import parse_records, with_repaired

CLEAN_COLUMNS = ["transaction_id", "tx_datetime", "customer_id", "terminal_id", "tx_amount", "received_at", "month_year"]
#: A message is late when it arrives more than an hour after its transaction.
LATE_MICROS = 3600 * 1_000_000
PAYLOAD = ["tx_datetime_text", "customer_id", "terminal_id", "tx_amount"]


def earliest_copies(parsed: DataFrame) -> DataFrame:
    """Per usable transaction id, the earliest message by (timestamp, partition, offset).

    ``is_new`` tells whether the id comes for the first time: the state keeps the time of the
    micro-batch that brought it, which is the same again when a batch is replayed.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", *PAYLOAD))
    usable = parsed.where(F.col("usable")).withColumn("_batch_time", F.current_timestamp())
    found = usable.groupBy("transaction_id").agg(first.alias("_first"), F.min("_batch_time").alias("_since"))
    return found.select("transaction_id", "_first", (F.col("_since") == F.current_timestamp()).alias("is_new"))


def unpack(updates: DataFrame) -> DataFrame:
    return updates.select(
        "transaction_id",
        F.col("_first.timestamp").alias("received_at"),
        F.col("_first.partition").alias("_partition"),
        F.col("_first.offset").alias("_offset"),
        *[F.col(f"_first.{c}").alias(c) for c in PAYLOAD],
        "is_new",
    )


def clean_updates(updates: DataFrame, history_customers: DataFrame, history_global: DataFrame) -> DataFrame:
    """Repair time and fill from stored profiles only; keeps the message coordinates."""
    rows = with_repaired(unpack(updates))
    filled = fill_invalid(
        rows.select("transaction_id", "tx_datetime", "customer_id", "terminal_id", "tx_amount", "received_at",
                    "_partition", "_offset", "is_new"),
        [customer_source("history_customer", history_customers), global_source("history_global", history_global)],
    )
    return filled.withColumn("month_year", month_key(F.col("tx_datetime")))


def first_copies_within(parsed: DataFrame, horizon: str) -> DataFrame:
    """Bounded-state variant of :func:`earliest_copies`: the first copy of each
    transaction id to arrive, remembered for ``horizon`` past the watermark.

    On Kafka, copies of a message share its key and so its partition, where
    arrival follows offsets and create times, so the first copy to arrive is
    the earliest. A copy arriving after the horizon is written again, and the
    keyed read still keeps the earliest row. A message whose own create time
    is already behind the watermark counts as late and is dropped, so the
    horizon must exceed the spread of create times across partitions.
    """
    usable = parsed.where(F.col("usable")).withWatermark("timestamp", horizon)
    firsts = usable.dropDuplicatesWithinWatermark(["transaction_id"])
    return firsts.select("transaction_id", F.struct("timestamp", "partition", "offset", *PAYLOAD).alias("_first"), F.lit(True).alias("is_new"))


def start_clean_stream(records: DataFrame, history_customers: DataFrame, history_global: DataFrame,
                       sink_dir: str, checkpoint_dir: str,
                       on_batch: Callable[[DataFrame, int], None] | None = None,
                       available_now: bool = True, dedup_horizon: str | None = None):
    """Start the cleaning stream; ``on_batch(rows, batch_id)`` may score each batch from its stored rows.

    By default deduplication keeps one state row per transaction id forever
    (exact whatever the arrival order); with ``dedup_horizon`` (say "48
    hours") state is dropped once the watermark passes it.
    """
    parsed = parse_records(records)
    if dedup_horizon:
        updates, mode = first_copies_within(parsed, dedup_horizon), "append"
    else:
        updates, mode = earliest_copies(parsed), "update"
    clean_dir = os.path.join(sink_dir, "clean")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = clean_updates(batch, history_customers, history_global)
        path = os.path.join(clean_dir, f"batch={batch_id:012d}")
        rows.write.mode("overwrite").parquet(path)
        if on_batch is not None:
            on_batch(batch.sparkSession.read.schema(rows.schema).parquet(path), batch_id)

    writer = (
        updates.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"clean-{os.path.basename(sink_dir)}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def keyed_result(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """One row per transaction id over all batch folders: the earliest message's row."""
    rows = spark.read.parquet(folder)
    w = Window.partitionBy("transaction_id").orderBy("received_at", "_partition", "_offset")
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*columns)


def read_clean(spark: SparkSession, sink_dir: str) -> DataFrame:
    return keyed_result(spark, os.path.join(sink_dir, "clean"), CLEAN_COLUMNS)


def start_quarantine_stream(records: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the stream that keeps unusable messages in their own sink."""
    bad = parse_records(records).where(~F.col("usable")).select("topic", "partition", "offset", "timestamp", "value_text")
    writer = (
        bad.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def start_rate_stream(records: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the stream that counts every message per whole second of its timestamp."""
    per_second = records.groupBy(F.date_trunc("second", F.col("timestamp")).alias("second")).agg(
        F.count(F.lit(1)).alias("messages")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink_dir, f"batch={batch_id:012d}"))

    writer = (
        per_second.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_peak_rate(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Per day: messages, the largest count in one second, and the earliest such second."""
    per_second = spark.read.parquet(sink_dir).groupBy("second").agg(F.max("messages").alias("n"))
    per_second = per_second.withColumn("day", F.to_date("second"))
    w = Window.partitionBy("day").orderBy(F.col("n").desc(), F.col("second").asc())
    best = per_second.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    totals = per_second.groupBy("day").agg(F.sum("n").cast("bigint").alias("messages"))
    return totals.join(best.select("day", F.col("n").cast("bigint").alias("peak_count"), F.col("second").alias("peak_second")), "day")


def start_delay_stream(records: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the stream that sums up, per day of arrival, how late messages come after their transaction.

    State is one row per day, and no watermark drops a message.
    """
    timed = with_repaired(parse_records(records))
    delay = F.unix_micros("timestamp") - F.unix_micros("tx_datetime")
    per_day = timed.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(delay).alias("timed_messages"),
        F.coalesce(F.sum((delay > LATE_MICROS).cast("int")), F.lit(0)).cast("bigint").alias("late_messages"),
        (F.max(delay) / 1e6).alias("max_delay_seconds"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink_dir, f"batch={batch_id:012d}"))

    writer = per_day.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def read_delays(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The latest sums of each day, which are those over the most messages."""
    columns = ["messages", "timed_messages", "late_messages", "max_delay_seconds"]
    return spark.read.parquet(sink_dir).groupBy("day").agg(F.max(F.struct(*columns)).alias("last")).select("day", "last.*")
