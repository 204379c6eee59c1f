"""Activity just before live transactions. All rows are made up for the tests."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardwash.operators.velocity import BEFORE_ALL, DAY, HOUR, SECOND, activity_before, recent_activity
from cardwash.plans import streams, streams_sql
from cardwash.sources.tables import TX_MESSAGES, read_table
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck


def plain(rows):
    out = []
    for received, at, transaction, *_, own in rows:
        if own:
            day = [r for r in rows if r[0] < received and at - DAY <= r[1] <= at - SECOND]
            hour = [r for r in day if r[1] >= at - HOUR]
            total = lambda part: sum(r[4] or 0 for r in part)
            out.append((transaction, at, len(hour), total(hour), len(day), total(day), len({r[3] for r in day} - {None}),
                        (at - max(r[1] for r in day)) // SECOND if day else None))
    return sorted(out)


def test_matches_a_comparison_with_every_row():
    pick = random.Random(5)
    for _ in range(300):
        step = pick.choice([SECOND // 2, 1800 * SECOND, 6 * HOUR])
        rows = [(pick.choice([BEFORE_ALL, *range(9)]), step * pick.randrange(12), i, pick.choice([None, 1, 2, 3]), pick.choice([None, 0.25, 7.5, 2.0**60]))
                for i in range(pick.randrange(30))]
        rows = [(*r, r[0] != BEFORE_ALL and pick.random() < 0.8) for r in rows]
        assert sorted(activity_before(rows)) == plain(rows)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stream_matches_batch_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = streams.stream_velocity_features(spark, data_dir)
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck(data_dir), streams_sql.STREAM_VELOCITY_FEATURES_SQL, found.columns))


def test_late_deliveries_and_restarts(spark, sf_tiny, tmp_path, monkeypatch):
    """Messages that are delivered in any order, an earlier copy with another customer among them, give what one batch gives."""
    start, pick = datetime(2023, 9, 1, 22), random.Random(2)
    messages = []
    for i in range(40):
        body = {"transaction_id": i % 36, "customer_id": pick.choice([1, 2]), "terminal_id": pick.randrange(1, 4), "tx_amount": 1.5 * i + 1,
                "tx_datetime": str(start + timedelta(minutes=pick.randrange(300)))}
        messages.append((json.dumps(body), i, start + timedelta(minutes=pick.randrange(600))))
    shape = read_table(spark, sf_tiny, TX_MESSAGES).limit(1).drop("value", "offset", "timestamp")
    columns = read_table(spark, sf_tiny, TX_MESSAGES).columns

    def deliver(folder, part):
        new = spark.createDataFrame(part, "value string, offset long, timestamp timestamp").withColumn("value", F.col("value").cast("binary"))
        new.crossJoin(shape).select(columns).coalesce(1).write.parquet(folder)

    def run(topic, root):
        monkeypatch.setattr(streams, "topic_records", lambda spark, _: streams.read_topic(spark, os.path.join(topic, "*", "*.parquet")))
        return rows_of_spark(streams.stream_velocity_features(spark, sf_tiny, root=root))

    deliver(str(tmp_path / "whole" / "f"), messages)
    whole = run(str(tmp_path / "whole"), str(tmp_path / "one"))
    assert len(whole) == 36 and any(r[3] for r in whole)
    for k in range(3):
        deliver(str(tmp_path / "parts" / f"f{k}"), messages[::-1][k::3])
        parts = run(str(tmp_path / "parts"), str(tmp_path / "many"))
    assert parts == whole
    assert run(str(tmp_path / "parts"), str(tmp_path / "many")) == whole


def test_history_of_other_days_is_not_shuffled(spark):
    history = spark.sql("SELECT 1L AS customer_id, TIMESTAMP '2023-05-01' + make_interval(0, 0, 0, CAST(id AS int)) AS tx_datetime, "
                        "2L AS terminal_id, 3D AS tx_amount FROM range(0, 100)")
    live = history.where("tx_datetime = '2023-06-01'").selectExpr("7L AS transaction_id", "tx_datetime + INTERVAL 1 HOUR AS received_at", "*")
    days = spark.sql("SELECT 1L AS customer_id, DATE '2023-06-01' AS _day")
    found = recent_activity(live, history, days)
    assert [(r.transaction_id, r.count_1d) for r in found.collect()] == [(7, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan, plan
