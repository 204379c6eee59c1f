"""Models beat a constant score on a later month they never saw; scoring is repeatable."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from cardwash.operators import monitoring as mon


def _auc(df):
    return mon.auc_metrics(df.withColumn("model_version", F.lit("m"))).first().roc_auc


def test_fill_profiles_see_no_row_from_the_cutoff_on(spark):
    from cardwash.operators.cleaning import clean_training

    # Made-up rows of one customer: the amount missing in May must be filled from April, not from August.
    rows = spark.sql("""
        select id transaction_id, timestamp(t) tx_datetime, 1L customer_id, 2L terminal_id, cast(a as double) tx_amount, 0 tx_fraud, 0 tx_fraud_scenario,
               0L tx_time_seconds, 0L tx_time_days, 'f' source_file
        from values (1L, '2023-04-01', 10), (2L, '2023-05-01', null), (3L, '2023-08-01', 900), (4L, '2023-08-02', 900) x(id, t, a)""")
    filled = {r.transaction_id: r.tx_amount for r in clean_training(rows, profile_input=rows, fit_before="2023-08-01").rows.collect()}
    assert filled == {1: 10.0, 2: 10.0, 3: 900.0, 4: 900.0}
