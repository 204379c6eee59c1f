"""Periodic stretches against a brute-force search."""

import random

import numpy as np

from cardwash.llm.periodic_runs import find_runs, periodic_runs


def brute_force(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((*k, p) for k, p in found.items())


def test_runs_equal_brute_force():
    pick = random.Random(3)
    seen = 0
    for trial in range(400):
        words = pick.choices(range(pick.choice([1, 2, 3, 50])), k=pick.randint(0, 70))
        for _ in range(pick.randint(0, 3)):
            unit = pick.choices(range(pick.choice([1, 2, 9])), k=pick.randint(1, 12))
            words += (unit * 20)[: pick.randint(20, 60)] + pick.choices(range(5), k=pick.randint(0, 4))
        expected = brute_force(words)
        seen += len(expected)
        assert find_runs(np.array(words, "int64")) == expected, words
    assert seen > 300


def test_texts(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in periodic_runs(odd_docs).collect()}
    assert periodic_runs(odd_docs).count() == odd_docs.count() and periodic_runs(no_docs).count() == 0
    assert rows[1].runs == rows[2].runs == rows[5].runs == [] and rows[1].collapsed_text == rows[5].collapsed_text == ""
    assert rows[7].collapsed_text == "日本語 \U0001f600 é"
    assert [tuple(r) for r in rows[3].runs] == [(0, 60_000, 977)] and len(rows[3].collapsed_text.split()) == 977
    text = "start here\n" + "buy now\tand save " * 9 + "buy  end"  # made up for the test
    row = periodic_runs(spark.createDataFrame([(None, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(2, 37, 4)] and row.collapsed_text == "start here buy now and save end"
