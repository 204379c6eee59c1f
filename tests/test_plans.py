"""Physical-plan checks: no Python in the hot path, partition pruning, pushdown."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardwash.plans import cleaning, features, monitoring
from cardwash.session import INITIAL_PARTITIONS, PARTITION_BYTES, deal_widely
from cardwash.sources.stores import read_monthly

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    cleaning.monthly_clean_totals, cleaning.invalid_value_report, features.build_features,
    monitoring.confusion_by_threshold, monitoring.merge_feedback,
])
def test_no_python_in_plans(spark, sf_tiny, query):
    plan = _plan(query(spark, sf_tiny))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_month_filter_prunes_partitions(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "training")
    cleaning.clean_training(spark, sf_tiny, output_dir=out)
    dataset = read_monthly(spark, os.path.join(out, "clean"))
    one_month = dataset.where(F.col("month_year") == "2023-05")
    plan = _plan(one_month)
    assert "PartitionFilters: [isnotnull(month_year" in plan and "2023-05" in plan, plan
    per_month = {r.month_year: r["count"] for r in dataset.groupBy("month_year").count().collect()}
    assert one_month.count() == per_month["2023-05"] > 0
    months = sorted(n for n in os.listdir(os.path.join(out, "clean")) if n.startswith("month_year="))
    assert "month_year=2023-05" in months


def test_profile_scans_prune_columns_and_push_filters(spark, sf_tiny):
    from cardwash.operators.profiles import customer_terminal_counts

    rows = cleaning.staged_profile_rows(spark, sf_tiny)
    plan = _plan(customer_terminal_counts(rows))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(terminal_id), GreaterThanOrEqual(terminal_id,0)]" in plan
    assert "ReadSchema: struct<customer_id:bigint,terminal_id:bigint>" in plan


def test_fill_has_no_nested_loop_join(spark, sf_tiny):
    plan = _plan(cleaning.monthly_clean_totals(spark, sf_tiny))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_months_of_a_row_are_worked_out_once_for_the_filter(spark, sf_tiny):
    """The filter compares two nested expressions; each may read its cell only a few times, or a row costs many times its worth."""
    plan = cleaning.cross_month_rows(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Filter" in line)
    assert condition.count("substring_index") + condition.count("regexp_extract") <= 3
    assert condition.count("date_format") == 1


def test_shuffles_begin_with_partitions_enough_for_the_table(spark):
    before = spark.conf.get(INITIAL_PARTITIONS, None)
    try:
        deal_widely(spark, 1000 * PARTITION_BYTES)
        deal_widely(spark, 10)
        assert spark.conf.get(INITIAL_PARTITIONS) == "1000"
    finally:
        spark.conf.unset(INITIAL_PARTITIONS) if before is None else spark.conf.set(INITIAL_PARTITIONS, before)


def test_only_rows_with_something_to_fill_are_shuffled(spark):
    """Made-up rows: a busy customer's whole rows stay where they are, and the result is that of filling all rows through the profiles."""
    from cardwash.operators.impute import customer_source, fill_invalid, fill_stored

    rows = spark.range(1000).select(
        F.lit(7).cast("long").alias("customer_id"), F.when(F.col("id") % 100 == 3, -1).otherwise(F.col("id") % 5).cast("long").alias("terminal_id"),
        F.when(F.col("id") % 100 == 4, float("nan")).when(F.col("id") % 100 != 5, F.col("id") + 1.0).alias("tx_amount"))
    profile = spark.createDataFrame([(7, 2, 30.5)], "customer_id long, terminal_id long, median_amount double")
    filled = fill_stored(rows, [customer_source("customer", profile)], with_sources=True)
    assert sorted(filled.collect()) == sorted(fill_invalid(rows, [customer_source("customer", profile)], with_sources=True).collect())
    whole, rest = filled._jdf.queryExecution().optimizedPlan().children().apply(0), filled._jdf.queryExecution().optimizedPlan().children().apply(1)
    assert "Join" not in whole.toString() and "Join" in rest.toString()


def test_a_task_reads_a_bounded_part_of_a_table(spark, sf_tiny):
    """By default a task reads more the larger the table is, and counts all of it before anything is shuffled."""
    cleaning.duplicate_id_conflicts(spark, sf_tiny)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
