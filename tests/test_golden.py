"""Worked cases of the cleaning rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwash.functions.parsing import parse_decimal, parse_integer
from cardwash.functions.timestamps import repair_timestamp
from cardwash.operators import cleaning as chains
from cardwash.operators import monitoring as mon
from cardwash.schema import DATA_COLUMNS

TIMESTAMP_CASES = [
    ("2019-08-22 05:03:09", "2019-08-22 05:03:09"),
    ("2019-08-22 24:00:00", "2019-08-23 00:00:00"),
    ("2019-12-31 24:00:00", "2020-01-01 00:00:00"),
    ("2020-02-28 24:00:00", "2020-02-29 00:00:00"),
    ("2019-08-22 10:60:00", "2019-08-22 11:00:00"),
    ("2019-08-22 10:10:60", "2019-08-22 10:11:00"),
    ("2019-08-22 24:60:60", "2019-08-23 01:01:00"),
    ("2019-08-22", "2019-08-22 00:00:00"),
    ("2019-08-22 10:15", "2019-08-22 10:15:00"),
    ("2019-08-22 10:15:05.7", "2019-08-22 10:15:05"),
    ("2019-08-22 23:60:00", "2019-08-23 00:00:00"),
    ("2019-08-22 10:59:60", "2019-08-22 11:00:00"),
    ("2019-08-22 23:59:60", "2019-08-23 00:00:00"),
    ("2019-08-22 48:00:00", "2019-08-24 00:00:00"),
    ("2023-3-5 7:5:9", "2023-03-05 07:05:09"),
    ("2019-08-22 xx:10:15", None),
    ("not-a-date 10:00:00", None),
    ("2019-02-30 10:00:00", None),
    ("2023-04-31 10:00:00", None),
    ("2023-01-32 10:00:00", None),
    (" 2019-08-22 10:00:00", None),
    ("2019-08-22T10:00:00", None),
    ("2019-08-22 10:00:00\n", None),
    (None, None),
]


def test_timestamp_repair_cases(spark):
    df = spark.createDataFrame(TIMESTAMP_CASES, "text string, want string")
    got = df.select("text", "want", F.date_format(repair_timestamp(F.col("text")), "yyyy-MM-dd HH:mm:ss").alias("got"))
    bad = [(r.text, r.want, r.got) for r in got.collect() if r.want != r.got]
    assert not bad


NUMBER_CASES = [
    ("007", 7, 7.0),
    ("12.7", 12, 12.7),
    ("-3.9", -3, -3.9),
    (" \t7\t ", 7, 7.0),
    ("+5", 5, 5.0),
    ("1e3", None, 1000.0),
    ("NaN", None, None),
    ("inf", None, None),
    ("1e400", None, None),
    ("", None, None),
    ("#" * 4000, None, None),
    ("Err", None, None),
    ("123.0", 123, 123.0),
    ("12.", None, None),
    (".5", None, None),
    ("99999999999999999999", None, 1e20),
    ("-0", 0, -0.0),
    ("1.50", 1, 1.5),
    ("1.0E10", None, 1e10),
    ("-Infinity", None, None),
    ("Infinity", None, None),
    ("5d", None, None),
    ("12\n", None, None),
    ("\t12 ", 12, 12.0),
    (None, None, None),
]


def test_number_parsing(spark):
    df = spark.createDataFrame(NUMBER_CASES, "text string, want_int bigint, want_double double")
    got = df.select("*", parse_integer(F.col("text")).alias("i"), parse_decimal(F.col("text")).alias("d")).collect()
    for r in got:
        assert r.i == r.want_int, r.text
        assert r.d == r.want_double, r.text


def test_int_column_range(spark):
    df = spark.createDataFrame([("3000000000",), ("2147483647",)], "t string")
    got = [r.v for r in df.select(parse_integer(F.col("t"), T.IntegerType()).alias("v")).collect()]
    assert got == [None, 2147483647]


def _raw(spark, rows):
    schema = ", ".join(f"{c} string" for c in DATA_COLUMNS) + ", source_file string"
    return spark.createDataFrame(rows, schema)


def _row(i, ts, customer, terminal, amount, fraud, scenario=None, file="raw/2019-08-22.txt"):
    scenario = fraud if scenario is None else scenario
    return (i, ts, customer, terminal, amount, "0", "0", fraud, scenario, file)


# Made-up training rows for the test, each carrying one kind of dirt.
GOLDEN_TRAINING = [
    _row("1", "2019-08-22 10:00:00", "1", "7", "10", "0"),
    _row("2", "2019-08-22 11:00:00", "1", "7", "20", "0"),
    _row("3", "2019-08-22 12:00:00", "1", "3", "30", "0"),
    _row("4", "2019-08-22 13:00:00", "1", "3", "40", "0"),
    _row("5", "2019-08-31 24:00:00", "1", "Err", "0", "0"),
    _row("6", "2019-08-23 10:60:00", "2", "9", "100", "1"),
    _row("7", "2019-08-23 12:00:00", "2", "-1", None, "0"),
    _row("8", "2019-08-24 09:00:00", "3", "7", "50", "0"),
    _row("8", "2019-08-24 09:00:00", "3", "7", "50", "0"),
    _row("9", "2019-08-24 10:00:60", "4", None, "-5", "0"),
    _row("10", "2019-08-25 09:00:00", None, "0", "60", "0"),
    _row("11", None, "3", "9", "70", "0"),
    _row("12", "2019-08-25 10:00:00", "3", "9", "80", None, "0"),
]


def test_golden_training_batch(spark):
    result = chains.clean_training(_raw(spark, GOLDEN_TRAINING))
    rows = {r.transaction_id: r for r in result.rows.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert (rows[5].tx_datetime, rows[5].terminal_id, rows[5].tx_amount) == (dt.datetime(2019, 9, 1), 3, 20.0)
    assert rows[5].month_year == "2019-09"
    assert rows[6].tx_datetime == dt.datetime(2019, 8, 23, 11, 0)
    assert (rows[7].terminal_id, rows[7].tx_amount) == (7, 100.0)
    assert (rows[9].tx_datetime, rows[9].terminal_id, rows[9].tx_amount) == (dt.datetime(2019, 8, 24, 10, 1), 7, 30.0)
    profile = {r.customer_id: (r.average_amount, r.median_amount, r.terminal_id) for r in result.customer_profile.collect()}
    assert profile == {1: (25.0, 20.0, 3), 2: (100.0, 100.0, None), 3: (50.0, 50.0, None)}
    g = result.global_profile.first()
    assert (g.most_freq_terminal, round(g.average_amount, 4), g.median_amount) == (7, 41.6667, 30.0)


def _history(spark):
    customers = spark.createDataFrame(
        [(1, 25.0, 20.0, 3), (2, 100.0, 100.0, None), (3, 50.0, 50.0, None)],
        "customer_id bigint, average_amount double, median_amount double, terminal_id bigint",
    )
    overall = spark.createDataFrame([(7, 41.6667, 30.0)], "most_freq_terminal bigint, average_amount double, median_amount double")
    return customers, overall


@pytest.mark.parametrize(
    "mode,want",
    [("batch_first", {21: (4, 500.0), 22: (4, 500.0), 23: (4, 500.0)}),
     ("history_only", {21: (3, 20.0), 22: (4, 500.0), 23: (7, 30.0)})],
)
def test_golden_incremental_batch(spark, mode, want):
    batch = _raw(spark, [
        _row("21", "2019-09-02 10:00:00", "1", None, None, "0"),
        _row("22", "2019-09-02 11:00:00", "5", "4", "500", "0"),
        _row("23", "2019-09-02 12:00:00", None, None, "0", "0"),
    ])
    customers, overall = _history(spark)
    got = {r.transaction_id: (r.terminal_id, r.tx_amount)
           for r in chains.clean_incremental(batch, customers, overall, mode=mode).collect()}
    assert got == want


def test_single_row_batch_falls_back_to_history(spark):
    batch = _raw(spark, [_row("21", "2019-09-02 10:00:00", "1", None, None, "0")])
    customers, overall = _history(spark)
    row = chains.clean_incremental(batch, customers, overall, mode="batch_first").first()
    assert (row.terminal_id, row.tx_amount) == (3, 20.0)


def _listing(spark, keys):
    return spark.createDataFrame([(k, 10, dt.datetime(2019, 1, 1), "e", "STANDARD") for k in keys],
                                 "key string, size bigint, last_modified timestamp, etag string, storage_class string")


def test_auc_example(spark):
    scored = spark.createDataFrame(
        [("m", 0.9, 1), ("m", 0.8, 0), ("m", 0.7, 1), ("m", 0.7, 0), ("m", 0.4, 1), ("m", 0.3, 0), ("m", 0.2, 0), ("m", 0.1, 0)],
        "model_version string, score double, label int",
    )
    r = mon.auc_metrics(scored).first()
    assert round(r.roc_auc, 6) == 0.766667
    assert round(r.pr_auc, 6) == 0.683333


def test_auc_matches_brute_force_across_bucket_edges(spark):
    import random

    rnd = random.Random(5)
    rows = [("m", rnd.choice([0.0, 1.0, 0.5, 0.25, 0.2500001, rnd.random()]), rnd.randint(0, 1)) for _ in range(400)]
    scored = spark.createDataFrame(rows, "model_version string, score double, label int")
    got = mon.auc_metrics(scored, group="model_version").first()
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert abs(got.roc_auc - pairs / (len(pos) * len(neg))) < 1e-9
    coarse = mon.auc_metrics(scored.withColumn("model_version", F.lit("m")), group="model_version").first()
    assert abs(coarse.roc_auc - got.roc_auc) < 1e-12


def test_exact_median_against_brute_force(spark):
    import math
    import random

    from cardwash.operators.profiles import quantile_with_mean

    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        group = 1 if i % 3 else rnd.randint(2, 40)
        value = rnd.choice([0.01, 1.0, 1.0, 2.0 ** 10, 1024.0000001, 1e-300, 1e300, round(rnd.uniform(0.01, 500), 2)])
        rows.append((group, value))
    rows.append((99, 7.5))
    df = spark.createDataFrame(rows, "g bigint, v double")
    got = {r.g: (r.quantile, r.mean) for r in quantile_with_mean(df, ["g"], "v", 0.5).collect()}
    groups: dict[int, list[float]] = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        vs.sort()
        want = vs[math.ceil(len(vs) / 2) - 1]
        assert got[g][0] == want, g
        assert math.isclose(got[g][1], sum(vs) / len(vs), rel_tol=1e-9)
    overall = sorted(v for _, v in rows)
    one = quantile_with_mean(df, [], "v", 0.5).first()
    assert one.quantile == overall[math.ceil(len(overall) / 2) - 1]
    for q in (0.01, 0.9, 1.0):
        r = quantile_with_mean(df, [], "v", q).first()
        assert r.quantile == overall[math.ceil(q * len(overall)) - 1], q
