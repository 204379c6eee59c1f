"""Score calibration, threshold choice over past months, and the de-identified release."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

import pytest

from cardwash.operators import backtests, calibration
from cardwash.plans import monitoring
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck


def best_rising(rows):
    """Probability of each distinct score: the largest, over starts up to it, of the smallest mean up to any later end."""
    scores = sorted({s for s, _ in rows})
    sums = {s: (sum(label for x, label in rows if x == s), sum(x == s for x, _ in rows)) for s in scores}

    def mean(a, b):
        return Fraction(sum(sums[s][0] for s in scores[a:b + 1]), sum(sums[s][1] for s in scores[a:b + 1]))

    return {s: max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1)) for i, s in enumerate(scores)}


def test_calibration_is_the_best_rising_fit(spark):
    made = {"a": [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)], "b": [(i * 37 % 60 / 60, int(i * i % 11 > 6)) for i in range(150)],
            "all": [(0.5, 1), (0.7, 1)], "falling": [(i / 40, int(i < 20)) for i in range(40)]}
    labeled = spark.createDataFrame([(v, s, label) for v, rows in made.items() for s, label in rows], "model_version string, score double, label int")
    table = calibration.score_calibration(labeled)
    runs = table.orderBy("model_version", "score_from").collect()
    for version, rows in made.items():
        mine, want = [r for r in runs if r.model_version == version], best_rising(rows)
        assert sum(r.requests for r in mine) == len(rows) and sum(r.frauds for r in mine) == sum(label for _, label in rows)
        assert [r.probability for r in mine] == sorted({float(p) for p in want.values()})
        for score, probability in want.items():
            assert [r.probability for r in mine if r.score_from <= score <= r.score_to] == [float(probability)]
    assert [(r.score_from, r.score_to, r.probability) for r in runs if r.model_version == "a"] == [(0.1, 0.1, 0.0), (0.2, 0.3, 0.5), (0.4, 0.4, 1.0)]
    scored = spark.createDataFrame([("a", 0.0), ("a", 0.25), ("a", 0.9), ("new", 0.5)], "model_version string, score double")
    found = calibration.with_probability(scored, table).collect()
    assert {(r.model_version, r.score): r.probability for r in found} == {("a", 0.0): 0.0, ("a", 0.25): 0.5, ("a", 0.9): 1.0, ("new", 0.5): None}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stored_calibration_covers_all_requests(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    runs = monitoring.score_calibration(spark, data_dir).orderBy("model_version", "score_from").collect()
    for last, run in zip(runs, runs[1:]):
        assert last.model_version != run.model_version or (last.probability < run.probability and last.score_to < run.score_from)
    assert sum(r.requests for r in runs) == monitoring.labeled(spark, data_dir).count()


def test_threshold_choice_against_trying_all(spark):
    """Made-up requests; the targets are loose enough that thresholds pass in several separate ranges."""
    rows = [("v", datetime(2023, 1 + i % 5, 3), i * 131 % 101 / 100, int(i * 7 % 13 < 1 + i * 131 % 101 // 25), float(i % 9)) for i in range(600)]
    limits = {"max_fpr": 0.8, "max_miss_rate": 0.16, "cap": 150}
    frame = spark.createDataFrame(rows, "model_version string, scored_at timestamp, score double, label int, amount double")
    got = {r.month: (r.threshold, r.held) for r in backtests.threshold_backtest(frame, **limits).collect()}

    def passes(month, threshold):
        mine = [r for r in rows if r[1].month == month]
        fp, tn = (sum(not r[3] and (r[2] >= threshold) == flag for r in mine) for flag in (True, False))
        missed = [r[4] for r in mine if r[3] and r[2] < threshold]
        return fp / (fp + tn) <= 0.8 and (not tn + len(missed) or len(missed) / (tn + len(missed)) <= 0.16) and sum(missed) <= 150

    want = {}
    for month in range(1, 6):
        good = [s for s in {r[2] for r in rows if r[1].month < month} if all(passes(m, s) for m in range(1, month))]
        want[f"2023-{month:02d}"] = (max(good), passes(month, max(good))) if good else (None, None)
    assert got == want
    assert any(threshold for threshold, _ in want.values())


def test_runs_without_fraud_are_merged_before_they_are_pooled():
    import pandas as pd

    from cardwash.operators.calibration import even_runs, pool_runs

    rows = [("a", 0.1, 0.1, 2, 0), ("a", 0.2, 0.2, 1, 0), ("a", 0.3, 0.3, 2, 1), ("a", 0.4, 0.4, 2, 1), ("a", 0.5, 0.5, 1, 1), ("a", 0.6, 0.6, 3, 3), ("b", 0.1, 0.1, 1, 1)]
    batch = pd.DataFrame(rows, columns=["model_version", "score_from", "score_to", "requests", "frauds"])
    assert list(even_runs(batch)) == [("a", 0.1, 0.2, 3, 0), rows[2], rows[3], ("a", 0.5, 0.6, 4, 4), rows[6]]
    pooled = [row for part in pool_runs([batch]) for row in part.itertuples(index=False, name=None)]
    assert pooled == [("a", 0.1, 0.2, 3, 0), ("a", 0.3, 0.4, 4, 2), ("a", 0.5, 0.6, 4, 4), rows[6]]


def test_customer_medians_shuffle_their_counts_once(spark):
    """Both levels of the exact median read the same counts. The rows are made up for the test."""
    from cardwash.operators.profiles import customer_amount_stats, quantile_with_mean

    rows = spark.range(300).selectExpr("id % 7 AS customer_id", "CAST(1 + id % 11 AS double) AS tx_amount")
    medians = quantile_with_mean(rows, ["customer_id"], "tx_amount")
    found = {r["customer_id"]: r["quantile"] for r in medians.collect()}
    assert found == {r["customer_id"]: r["median_amount"] for r in customer_amount_stats(rows).collect()}
    assert "ReusedExchange" in medians._jdf.queryExecution().executedPlan().toString()
