"""Ranks over crowded scores, stored models, keys in event logs, and snapshots under late messages. All data are made up for the tests."""

from __future__ import annotations

import glob
import json
import os
import subprocess
import sys

import pytest
from cardwash.plans import features, streams
from cardwash.sources.tables import table_path
from tests.compare import assert_same_rows, rows_of_spark


def test_later_rows_and_feedback_change_no_retraining_set(spark, sf_tiny, tmp_path):
    cutoff = "2023-06-01 00:00:00"
    whole = features.retraining_set(spark, sf_tiny, cutoff)
    cut = str(tmp_path)
    early = "coalesce(try_cast(left(trim(tx_datetime), 10) AS date) < date'2023-06-02', true)"
    spark.read.parquet(table_path(sf_tiny, "raw_transactions")).where(early).write.parquet(table_path(cut, "raw_transactions"))
    spark.read.parquet(table_path(sf_tiny, "feedback")).where(f"received_at < timestamp'{cutoff}'").write.parquet(table_path(cut, "feedback"))
    assert_same_rows(rows_of_spark(features.retraining_set(spark, cut, cutoff)), rows_of_spark(whole))


def test_snapshots_do_not_depend_on_how_the_stream_is_cut(spark, sf_tiny, tmp_path, monkeypatch):
    whole = rows_of_spark(streams.stream_feature_refresh(spark, sf_tiny))
    messages = spark.read.parquet(table_path(sf_tiny, "tx_messages"))
    for name, part in (("a", "offset % 3 = 1"), ("b", "offset % 3 = 0"), ("c", "offset % 3 = 2")):  # late and early ones mixed
        messages.where(part).coalesce(1).write.parquet(str(tmp_path / "topic" / name))
    in_parts = lambda upto: streams.read_topic(spark, str(tmp_path / "topic" / upto), files_per_batch=1)
    for upto in ("[a]", "[a-c]"):  # the second run is a restart that finds more
        monkeypatch.setattr(streams, "topic_records", lambda *_: in_parts(upto))
        found = streams.stream_feature_refresh(spark, sf_tiny, str(tmp_path / "run"))
    assert_same_rows(rows_of_spark(found), whole)
