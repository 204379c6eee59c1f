"""Stretches of text that repeat with a fixed period, such as a sentence pasted forty times.

A run is found from one square in it: the last place where a word sequence of the run's period follows itself. That
square branches: after it, the text goes on differently from its first half. In the suffix array, both halves then
lie in the LCP interval of the period's length, in different children. So for each interval, every suffix outside the
largest child looks up where the suffixes one period before and after it stand.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwash.llm.frames import slices, whole_text

#: A run has so many words, and so many periods, at least.
MIN_WORDS, MIN_PERIODS = 24, 3
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ranks_by_doubling(words: np.ndarray, up_to: int | None = None) -> np.ndarray:
    """Rank of each suffix, equal ones alike; with ``up_to`` by as many items at most, and more than half of that."""
    rank, length = np.unique(words, return_inverse=True)[1].astype("int64"), 1
    while length < (up_to // 2 + 1 if up_to else len(words)) and rank.max(initial=0) < len(words) - 1:
        after = np.zeros(len(rank), "int64")
        after[:-length] = rank[length:] + 1
        rank = np.unique(rank * (len(words) + 1) + after, return_inverse=True)[1].astype("int64")
        length *= 2
    return rank


def common_prefixes(words: list[int], order: list[int], place: list[int]) -> list[int]:
    """LCP array: ``lcp[k]`` items are common to the suffixes at places ``k - 1`` and ``k``."""
    n, same = len(words), 0
    lcp = [0] * n
    for i in range(n):
        if place[i]:
            j = order[place[i] - 1]
            top = n - max(i, j)
            while same < top and words[i + same] == words[j + same]:
                same += 1
            lcp[place[i]] = same
            same = max(0, same - 1)
        else:
            same = 0
    return lcp


def branching_squares(order: list[int], place: list[int], lcp: list[int]) -> list[tuple[int, int]]:
    """``(period, start)`` of every square whose halves are followed by different words."""
    n, found = len(order), set()

    def check(depth: int, bounds: list[int]) -> None:
        low, high = bounds[0], bounds[-1]
        largest = max(range(len(bounds) - 1), key=lambda c: bounds[c + 1] - bounds[c])
        for child, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if child == largest:
                continue
            for i in order[a:b]:
                if i + depth < n and low <= (k := place[i + depth]) < high and not a <= k < b:
                    found.add((depth, i))
                if i >= depth and low <= (k := place[i - depth]) < high and not a <= k < b:
                    found.add((depth, i - depth))

    open_ = [(0, [0])]  # intervals around the current place: depth and where their children begin
    for k in range(1, n + 1):
        depth, start = lcp[k] if k < n else -1, k - 1
        while open_ and open_[-1][0] > depth:
            inner, bounds = open_.pop()
            if inner:
                check(inner, [*bounds, k])
            start = bounds[0]
        if depth >= 0:
            if open_ and open_[-1][0] == depth:
                open_[-1][1].append(k)
            else:
                open_.append((depth, [start, k]))
    return sorted(found)


def rotate_back(words: np.ndarray, start: int, period: int) -> int:
    """First place from which the words up to ``start`` keep the period."""
    step = 64
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, step * 2
    return 0


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of a text whose words are given as numbers, by start."""
    if len(words) < MIN_WORDS:
        return []
    place = ranks_by_doubling(words)
    order = np.argsort(place).tolist()
    place = place.tolist()
    lcp = common_prefixes(words.tolist(), order, place)
    runs: list[tuple[int, int, int]] = []
    ends: dict[int, list[tuple[int, int]]] = {}  # runs by the place where they end
    for period, start in branching_squares(order, place, lcp):
        end = start + 2 * period
        if any(first <= start and period % shorter == 0 for first, shorter in ends.get(end, ())):
            continue  # several periods of a run already found
        first = rotate_back(words, start, period)
        if end - first >= MIN_PERIODS * period:
            ends.setdefault(end, []).append((first, period))
            if end - first >= MIN_WORDS:
                runs.append((first, end - first, period))
    return sorted(runs)


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words, less those that a run repeats after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return " ".join(np.array(words, object)[keep]) if runs else " ".join(words)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    least = MIN_WORDS - MIN_WORDS // MIN_PERIODS  # a run repeats so many words in a row at least
    for batch in slices(batches):
        texts = [WORD.findall(t) for t in batch.column(1).to_pylist()]
        sizes = np.array([len(t) for t in texts])
        flat = pa.array([w for t in texts for w in t], pa.string()).dictionary_encode().indices.to_numpy().astype("int64")
        owner = np.repeat(np.arange(len(texts)), sizes)
        # All texts at once, kept apart by their numbers: only those that repeat a stretch can have a run.
        rank = ranks_by_doubling(owner * (flat.max(initial=0) + 1) + flat, up_to=least)
        again = np.bincount(rank, minlength=1)[rank] > 1 if len(rank) else np.zeros(0, bool)
        repeats = np.zeros(len(texts), bool)
        repeats[owner[again]] = True
        starts = np.concatenate([[0], np.cumsum(sizes)])
        runs = [find_runs(flat[a:b]) if r else [] for r, a, b in zip(repeats, starts, starts[1:])]
        yield pa.RecordBatch.from_arrays([
            batch.column(0),
            pa.array([[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs], RUN_TYPE),
            pa.array([without_repeats(words, found) for words, found in zip(texts, runs)], pa.large_string()),
        ], ["doc", "runs", "collapsed_text"])


RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``(id_column, runs, collapsed_text)``, one row per input row.

    ``runs`` lists ``start, length, period`` in words, by start and period: stretches of 24 words and three periods at least
    that no neighbouring word extends, each with its smallest period. ``collapsed_text`` has the words of the text,
    joined by one space, with every run cut to its first period. A NULL or empty text has no runs and an empty
    ``collapsed_text``. Repeated rows and ids are handled row by row; other columns do not matter.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(docs[id_column].alias("doc"), whole_text().alias("text")).mapInArrow(
        _search, f"doc {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed_text string")
    return found.withColumnRenamed("doc", id_column)
