"""Jobs that run again and again on data that keeps coming. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F
from cardwash.functions.validity import cents
from cardwash.plans import monitoring
from cardwash.session import is_local
from cardwash.streaming.topic import RECORD_SCHEMA, parse_records

HEADER = "transaction_id,tx_datetime,customer_id,terminal_id,tx_amount,tx_time_seconds,tx_time_days,tx_fraud,tx_fraud_scenario\n"


def _put(root, name, rows):
    os.makedirs(root / "raw", exist_ok=True)
    (root / "raw" / name).write_text(HEADER + "".join(f"{i},{when},5,7,10.5,1,1,0,0\n" for i, when in rows))


def test_upserting_the_same_labels_twice_changes_nothing(spark, tmp_path):
    merged = spark.createDataFrame([(1, 0, 1, 1, None, 1), (None, 0, None, 0, None, 0)],
                                   monitoring.LABEL_TABLE_SCHEMA)
    first = monitoring.upsert_labels(spark, str(tmp_path / "labels"), merged).collect()
    assert sorted(monitoring.upsert_labels(spark, str(tmp_path / "labels"), merged).collect(), key=str) == sorted(first, key=str)


@pytest.mark.parametrize("value, usable", [
    (b'{"transaction_id": 7}', True), (b' {"transaction_id": 7} \n', True), (b'{"transaction_id": 7} x', False),
    (b'{"transaction_id": 7}{"transaction_id": 8}', False), (b'{"transaction_id": 7, "note": "\xff"}', False), (b"[1]", False), (None, False)])
def test_usable_messages_are_one_object_in_utf8(spark, value, usable):
    row = (None, value if value is None else bytearray(value), "t", 0, 1, None, 0)
    assert parse_records(spark.createDataFrame([row], RECORD_SCHEMA)).first().usable == usable


def test_large_amounts_are_summed_not_lost(spark):
    frame = spark.createDataFrame([(1e17,), (2.0,), (float("nan"),)], "a double")
    assert frame.agg(F.sum(cents(F.col("a")))).first()[0] == 10**17 + 2


def test_only_a_local_session_may_do_without_a_shared_folder():
    assert is_local("local[8]") and not is_local("local-cluster[3,2,1024]") and not is_local("yarn")
