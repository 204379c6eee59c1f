"""Versioned stores: reruns with the same inputs leave the same table."""

from __future__ import annotations

import os

from cardwash.plans import monitoring, profiles
from tests.compare import rows_of_spark


def test_profile_store_rerun_is_stable(spark, sf_tiny, tmp_path):
    store = str(tmp_path / "profiles")
    first = rows_of_spark(profiles.refresh_profile_store(spark, sf_tiny, store_dir=store))
    second = rows_of_spark(profiles.refresh_profile_store(spark, sf_tiny, store_dir=store))
    assert first == second and len(first) > 0
    versions = sorted(n for n in os.listdir(store) if n.startswith("version="))
    assert len(versions) == 2


def test_label_table_rerun_is_stable(spark, sf_tiny, tmp_path):
    table = str(tmp_path / "labels")
    first = rows_of_spark(monitoring.merge_feedback(spark, sf_tiny, table_dir=table))
    second = rows_of_spark(monitoring.merge_feedback(spark, sf_tiny, table_dir=table))
    assert first == second and len(first) > 0
    keys = [r[0] for r in first]
    assert len(keys) == len(set(keys))
