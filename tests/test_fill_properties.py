"""Properties of the fill, on random small batches."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwash.operators import cleaning as chains
from cardwash.schema import DATA_COLUMNS

# Made-up raw cells for the test: ids, sometimes missing or malformed, and
# amounts that are sometimes zero, negative or not numbers.
CUSTOMERS = st.sampled_from(["1", "2", "3", "007", None, "x"])
TERMINALS = st.sampled_from(["0", "5", "5", "9", "-1", "Err", None, "12.0"])
AMOUNTS = st.sampled_from(["10", "20", "20.5", "0", "-3", "NaN", None, "40"])
TIMES = st.sampled_from(["2023-05-01 10:00:00", "2023-05-31 24:00:00", "bad", None])

ROWS = st.lists(st.tuples(CUSTOMERS, TERMINALS, AMOUNTS, TIMES), min_size=1, max_size=30)


def _raw(spark, rows):
    schema = ", ".join(f"{c} string" for c in DATA_COLUMNS) + ", source_file string"
    data = [(str(i), t, c, term, a, "0", "0", "0", "0", "raw/2023-05-01.csv") for i, (c, term, a, t) in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def _history(spark):
    customers = spark.createDataFrame([(1, 15.0, 10.0, 5), (3, 40.0, 40.0, None)],
                                      "customer_id bigint, average_amount double, median_amount double, terminal_id bigint")
    overall = spark.createDataFrame([(9, 20.0, 20.0)], "most_freq_terminal bigint, average_amount double, median_amount double")
    return customers, overall


def _valid_t(v):
    return v is not None and v >= 0


def _valid_a(v):
    return v is not None and not math.isnan(v) and v > 0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_fill_keeps_rows_and_valid_cells(spark, rows):
    raw = _raw(spark, rows)
    customers, overall = _history(spark)
    before = {r.transaction_id: r for r in chains.incremental_rows(raw).collect()}
    for mode in ("batch_first", "history_only"):
        filled = chains.clean_incremental(raw, customers, overall, mode=mode)
        after = {r.transaction_id: r for r in filled.collect()}
        assert set(after) == set(before) and filled.count() == len(rows)
        for k, b in before.items():
            a = after[k]
            if _valid_t(b.terminal_id):
                assert a.terminal_id == b.terminal_id
            else:
                assert a.terminal_id is None or _valid_t(a.terminal_id)
            if _valid_a(b.tx_amount):
                assert a.tx_amount == b.tx_amount
            else:
                assert a.tx_amount is None or _valid_a(a.tx_amount)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_history_fill_is_idempotent_and_partition_free(spark, rows):
    raw = _raw(spark, rows)
    customers, overall = _history(spark)
    once = chains.clean_incremental(raw, customers, overall, mode="history_only")
    first = sorted(tuple(r) for r in once.collect())
    spread = sorted(tuple(r) for r in chains.clean_incremental(raw.repartition(5), customers, overall,
                                                               mode="history_only").collect())
    assert first == spread
    # Filling the filled cells again changes nothing.
    refill = once.select(*[once[c].cast("string").alias(c) for c in DATA_COLUMNS], "source_file")
    again = chains.clean_incremental(refill, customers, overall, mode="history_only")
    assert sorted((r.transaction_id, r.terminal_id, r.tx_amount) for r in again.collect()) == \
        sorted((r[0], r[3], r[4]) for r in first)
