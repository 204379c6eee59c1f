"""Trailing activity of quiet and busy customers and terminals. All rows are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from tests.compare import assert_same_rows

DAY = 86400


def test_live_rows_look_up_only_their_own_snapshots(spark):
    from cardwash.streaming.scoring import snapshots_for

    rows = spark.sql("SELECT TIMESTAMP'2023-05-03 10:00:00' AS tx_datetime, TIMESTAMP'2023-09-05 00:00:00' AS received_at UNION ALL SELECT NULL, TIMESTAMP'2023-05-07 01:00:00'")
    snapshots = spark.sql("SELECT explode(sequence(TIMESTAMP'2023-05-01', TIMESTAMP'2023-05-31', INTERVAL 1 DAY)) AS as_of")
    assert sorted(r["as_of"].day for r in snapshots_for(rows, snapshots).collect()) == [3, 7]
