"""Stream jobs against batch SQL over the topic archive; sketch statistics
against the rank bounds they promise; the profile-store upsert."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from cardwash.plans import profiles, streams
from cardwash.plans import cleaning_sql as ref
from cardwash.plans import streams_sql
from cardwash.plans.monitoring import scoring_latency_percentiles
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck

STREAM_CASES = [
    ("stream_clean", streams.stream_clean, streams_sql.STREAM_CLEAN_SQL),
    ("stream_quarantine", streams.stream_quarantine, streams_sql.STREAM_QUARANTINE_SQL),
    ("stream_peak_rate", streams.stream_peak_rate, streams_sql.STREAM_PEAK_RATE_SQL),
    ("stream_feature_lookup", streams.stream_feature_lookup, streams_sql.STREAM_FEATURE_LOOKUP_SQL),
    ("refresh_profile_store", profiles.refresh_profile_store, ref.REFRESH_PROFILE_STORE_SQL),
]


@pytest.mark.parametrize("name,query,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stream_results_match_batch_sql(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    df = query(spark, data_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(data_dir), sql, df.columns))


def test_stream_restart_changes_nothing(spark, sf_tiny, tmp_path):
    root = str(tmp_path / "stream")
    first = rows_of_spark(streams.stream_clean(spark, sf_tiny, root=root))
    again = rows_of_spark(streams.stream_clean(spark, sf_tiny, root=root))
    assert first == again and len(first) > 0


def _rank_ok(values_sorted, value, q, eps):
    n = len(values_sorted)
    lo, hi = bisect_left(values_sorted, value) + 1, bisect_right(values_sorted, value)
    if lo > hi:
        return False
    target = math.ceil(q * n)
    return max(lo - target, target - hi, 0) <= eps * n


def test_sketch_medians_within_rank_error(spark, sf_small):
    population = defaultdict(list)
    for c, a in duck(sf_small).execute(ref.VALID_AMOUNTS_SQL).fetchall():
        population[c].append(a)
    everything = sorted(a for v in population.values() for a in v)
    for r in profiles.customer_amount_stats(spark, sf_small).collect():
        values = sorted(population[r.customer_id])
        assert r.valid_count == len(values)
        assert _rank_ok(values, r.median_amount, 0.5, 1e-4), r
    g = profiles.global_amount_stats(spark, sf_small).first()
    assert g.valid_count == len(everything)
    assert _rank_ok(everything, g.median_amount, 0.5, 0.01)


def test_latency_percentiles_within_rank_error(spark, sf_small):
    population = defaultdict(list)
    for m, d, ms in duck(sf_small).execute(ref.REQUEST_LATENCIES_SQL).fetchall():
        population[(m, d)].append(ms)
    got = scoring_latency_percentiles(spark, sf_small).collect()
    assert len(got) == len(population)
    for r in got:
        values = sorted(population[(r.model_version, r.day)])
        assert r.requests == len(values) and r.max_ms == values[-1]
        for q, v in [(0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)]:
            assert _rank_ok(values, v, q, 0.01), (r, q)


def test_stream_over_many_batches_with_restart_equals_one_batch(spark, sf_tiny, tmp_path):
    import os

    from pyspark.sql import functions as F

    from cardwash.plans.streams import _history
    from cardwash.sources.tables import TX_MESSAGES, read_table
    from cardwash.streaming import jobs
    from cardwash.streaming.topic import read_topic

    whole = rows_of_spark(streams.stream_clean(spark, sf_tiny, root=str(tmp_path / "one")))
    # The archive is split into four files by offset, so copies of one message
    # can land in different files and so in different micro-batches.
    records = read_table(spark, sf_tiny, TX_MESSAGES)
    ranked = records.withColumn(
        "_part", F.when(F.col("offset") % 4 == 0, F.lit(0)).otherwise((F.col("offset") % 3) + 1)
    )
    folder = str(tmp_path / "topic")
    for part in range(4):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"f{part}"))
    customers, overall = _history(spark, sf_tiny)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    glob = os.path.join(folder, "f*", "*.parquet")
    query = jobs.start_clean_stream(read_topic(spark, glob, files_per_batch=2), customers, overall, sink, checkpoint)
    query.awaitTermination()
    # A restart from the same checkpoint finds nothing new and keeps the result.
    jobs.start_clean_stream(read_topic(spark, glob, files_per_batch=1), customers, overall, sink, checkpoint).awaitTermination()
    batches = [n for n in os.listdir(os.path.join(sink, "clean")) if n.startswith("batch=")]
    assert len(batches) >= 2
    assert rows_of_spark(jobs.read_clean(spark, sink)) == whole


def test_bounded_state_dedup_matches_exact(spark, sf_small, tmp_path):
    import os

    from cardwash.plans.streams import _history, topic_records
    from cardwash.streaming import jobs

    customers, overall = _history(spark, sf_small)
    sink = str(tmp_path / "sink")
    query = jobs.start_clean_stream(topic_records(spark, sf_small), customers, overall, sink,
                                    os.path.join(str(tmp_path), "checkpoint"), dedup_horizon="48 hours")
    query.awaitTermination()
    got = rows_of_spark(jobs.read_clean(spark, sink))
    want = rows_of_duck(duck(sf_small), streams_sql.STREAM_CLEAN_SQL, jobs.CLEAN_COLUMNS)
    assert_same_rows(got, want)


def test_stream_score_decisions_and_restart(spark, sf_tiny, tmp_path):
    import os

    root = str(tmp_path / "score")
    first = streams.stream_score(spark, sf_tiny, root=root)
    rows = first.collect()
    cleaned = streams.stream_clean(spark, sf_tiny, root=str(tmp_path / "clean"))
    assert sorted(r.transaction_id for r in rows) == sorted(r.transaction_id for r in cleaned.collect())
    assert all(0.0 <= r.score <= 1.0 and r.decision == int(r.score >= r.threshold) for r in rows)
    assert {r.model_version for r in rows} == {streams.STREAM_VERSION}
    outgoing = spark.read.parquet(os.path.join(root, "outgoing")).collect()
    assert {int(r.key) for r in outgoing} == {r.transaction_id for r in rows}
    log = spark.read.parquet(os.path.join(root, "prediction_log"))
    assert log.select("model_version").distinct().count() == 1 and log.count() == len(rows)
    # Restarting from the checkpoint finds nothing new and emits no other decision.
    again = streams.stream_score(spark, sf_tiny, root=root).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in rows)


def test_earlier_copy_in_a_later_batch_makes_no_second_decision(spark, sf_tiny, tmp_path):
    import os
    from datetime import datetime

    from pyspark.sql import functions as F

    from cardwash.plans.streams import _history
    from cardwash.sources.tables import TX_MESSAGES, read_table
    from cardwash.streaming import jobs
    from cardwash.streaming.topic import read_topic

    # Two messages of one transaction, made up for the test; the earlier one arrives last.
    like = read_table(spark, sf_tiny, TX_MESSAGES).limit(1)
    folder, seen = str(tmp_path / "topic"), []
    customers, overall = _history(spark, sf_tiny)
    for step, (amount, minute) in enumerate([(900.0, 5), (5.0, 1)]):
        body = f'{{"transaction_id": 7, "tx_datetime": "2023-09-01 10:00:00", "customer_id": 1, "terminal_id": 2, "tx_amount": {amount}}}'
        message = like.withColumns({"value": F.lit(body).cast("binary"), "offset": F.lit(step).cast("long"),
                                    "timestamp": F.lit(datetime(2023, 9, 1, 11, minute))})
        message.write.parquet(os.path.join(folder, f"f{step}"))
        jobs.start_clean_stream(read_topic(spark, os.path.join(folder, "f*", "*.parquet")), customers, overall,
                                str(tmp_path / "sink"), str(tmp_path / "checkpoint"),
                                on_batch=lambda rows, _: seen.extend(rows.collect())).awaitTermination()
    assert [(r.tx_amount, r.is_new) for r in seen] == [(900.0, True), (5.0, False)]
    assert jobs.read_clean(spark, str(tmp_path / "sink")).first().tx_amount == 5.0
