"""What a model's score means: the fraud probability behind each range of scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "model_version string, score_from double, score_to double, requests bigint, frauds bigint"


def even_runs(batch: pd.DataFrame) -> Iterator[tuple]:
    """The runs of a batch, in which neighbours of one version that are all free of fraud, or all nothing but fraud, are merged."""
    version, low, high, requests, frauds = (batch[c].to_numpy() for c in batch.columns)
    kind = np.select([frauds == 0, frauds == requests], [0, 1], 2)
    starts = np.flatnonzero(np.r_[True, (kind[1:] == 2) | (kind[1:] != kind[:-1]) | (version[1:] != version[:-1])])
    ends = np.r_[starts[1:], len(batch)] - 1
    sums = (np.add.reduceat(counts, starts).tolist() for counts in (requests, frauds))
    return zip(version[starts], low[starts].tolist(), high[ends].tolist(), *sums)


def pool_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbouring runs of scores, given in order, until the share of frauds rises from run to run."""
    columns, runs = [], []
    for batch in batches:
        if batch.empty:
            continue
        columns = list(batch.columns)
        for version, low, high, requests, frauds in even_runs(batch):
            if runs and runs[-1][0] != version:
                yield pd.DataFrame(runs, columns=columns)
                runs = []
            while runs and runs[-1][4] * requests >= frauds * runs[-1][3]:
                _, low, _, more, more_frauds = runs.pop()
                requests, frauds = requests + more, frauds + more_frauds
            runs.append((version, low, high, requests, frauds))
    if runs:
        yield pd.DataFrame(runs, columns=columns)


def score_calibration(labeled: DataFrame) -> DataFrame:
    """Per model version, the rising probabilities that fit the labels best, one row per run of scores that share one.

    Runs merged within a range of scores stay merged whatever lies beyond it. So all ranges are pooled in parallel first, and
    one task per version then pools what is left: with n requests, runs of different shares number n^(2/3) at most in a range.
    """
    scores = labeled.groupBy("model_version", F.col("score").alias("score_from"), F.col("score").alias("score_to")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum((F.col("label") == 1).cast("bigint")).alias("frauds"))
    order = ["model_version", "score_from"]
    ranges = scores.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pool_runs, RUNS)
    runs = ranges.repartition("model_version").sortWithinPartitions(*order).mapInPandas(pool_runs, RUNS)
    return runs.withColumn("probability", F.col("frauds") / F.col("requests"))


def with_probability(scored: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``probability``: that of the last run of the row's model version that starts at or below its score.

    Scores below all runs take the first one's; versions without a calibration get NULL.
    """
    runs = calibration.groupBy("model_version").agg(F.sort_array(F.collect_list(F.struct("score_from", "probability"))).alias("_runs"))
    reached = F.size(F.filter("_runs", lambda run: run["score_from"] <= F.col("score")))
    return scored.join(runs, "model_version", "left").withColumn(
        "probability", F.get("_runs", F.greatest(reached - 1, F.lit(0)))["probability"]).drop("_runs")
