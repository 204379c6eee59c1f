"""Cleaning queries against SQL stating what they return, run by DuckDB, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from cardwash.plans import cleaning, profiles
from cardwash.plans import cleaning_sql as ref
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = [
    ("cast_to_schema", cleaning.cast_to_schema, ref.CAST_TO_SCHEMA_SQL),
    ("dedup_rows", cleaning.dedup_rows, ref.DEDUP_ROWS_SQL),
    ("training_rows", cleaning.training_rows, ref.TRAINING_ROWS_SQL),
    ("repair_timestamp", cleaning.repair_timestamp_report, ref.REPAIR_TIMESTAMP_SQL),
    ("clean_training", cleaning.clean_training, ref.CLEAN_TRAINING_SQL),
    ("monthly_clean_totals", cleaning.monthly_clean_totals, ref.MONTHLY_CLEAN_TOTALS_SQL),
    ("fill_source_counts", cleaning.fill_source_counts, ref.FILL_SOURCE_COUNTS_SQL),
    ("label_balance", cleaning.label_balance, ref.LABEL_BALANCE_SQL),
    ("time_split", cleaning.time_split, ref.TIME_SPLIT_SQL),
    ("peak_transaction_rate", cleaning.peak_transaction_rate, ref.PEAK_TRANSACTION_RATE_SQL),
    ("invalid_value_report", cleaning.invalid_value_report, ref.INVALID_VALUE_REPORT_SQL),
    ("training_drop_report", cleaning.training_drop_report, ref.TRAINING_DROP_REPORT_SQL),
    ("duplicate_id_conflicts", cleaning.duplicate_id_conflicts, ref.DUPLICATE_ID_CONFLICTS_SQL),
    ("cross_month_rows", cleaning.cross_month_rows, ref.CROSS_MONTH_ROWS_SQL),
    ("late_file_rows", cleaning.late_file_rows, ref.LATE_FILE_ROWS_SQL),
    ("customer_terminal_counts", profiles.customer_terminal_counts, ref.CUSTOMER_TERMINAL_COUNTS_SQL),
    ("customer_modal_terminal", profiles.customer_modal_terminal, ref.CUSTOMER_MODAL_TERMINAL_SQL),
    ("global_modal_terminal", profiles.global_modal_terminal, ref.GLOBAL_MODAL_TERMINAL_SQL),
    ("customer_profile", profiles.customer_profile, ref.CUSTOMER_PROFILE_SQL),
    ("global_profile", profiles.global_profile, ref.GLOBAL_PROFILE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    got_df = query(spark, data_dir)
    columns = got_df.columns
    got = rows_of_spark(got_df, columns)
    want = rows_of_duck(duck(data_dir), sql, columns)
    assert_same_rows(got, want)
