"""A customer's activity just before each live transaction, counting only what had arrived by then.

An earlier row must lie in the hour or day before the transaction, and must have arrived before it. Rows are
taken in order of arrival. Each reaches the transactions of a stretch of time after it: it is added to that stretch of
a Fenwick tree, and a transaction reads the sum at its own place. So no pairs of rows are formed, however busy a customer is.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR, DAY = 3600 * SECOND, 86_400 * SECOND
FEATURES = {"count_1h": "long", "amount_1h": "double", "count_1d": "long", "amount_1d": "double", "terminals_1d": "long",
            "seconds_since_last": "long"}
#: Amounts are summed as whole multiples of this part, so the order of rows never shows in a sum.
PARTS = 1 << 80
BEFORE_ALL = -(1 << 63)
#: Results that go back to Spark at once.
SENT_ROWS = 10_000


class Stretches:
    """Sums at places in a row: a value is added to a stretch of places and read at one."""

    def __init__(self, places: int):
        self._tree = [0] * (places + 1)

    def add(self, start: int, end: int, value: int) -> None:
        for place, change in ((start + 1, value), (end + 1, -value)):
            while place < len(self._tree):
                self._tree[place] += change
                place += place & -place

    def at(self, place: int) -> int:
        place, total = place + 1, 0
        while place:
            total += self._tree[place]
            place &= place - 1
        return total


def activity_before(rows: list[tuple]) -> list[tuple]:
    """``(transaction_id, at, *FEATURES)`` of the rows marked ``own``.

    ``rows`` are one customer's ``(received, at, transaction_id, terminal_id, tx_amount, own)``, times in microseconds.
    """
    times = sorted({at for _, at, *_, own in rows if own})
    hour, day, terminals = (Stretches(len(times)) for _ in range(3))
    seen, seen_at, out = [], defaultdict(list), []
    for _, arrived in groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        together = list(arrived)  # rows that arrive at the same time do not count for each other
        for _, at, transaction, *_, own in together:
            if own:
                place, last = bisect_left(times, at), bisect_right(seen, at - SECOND)
                in_hour, in_day = last - bisect_left(seen, at - HOUR), last - bisect_left(seen, at - DAY)
                out.append((transaction, at, in_hour, hour.at(place) / PARTS, in_day, day.at(place) / PARTS, terminals.at(place),
                            (at - seen[last - 1]) // SECOND if in_day else None))
        for _, at, _, terminal, amount, _ in together:
            start, end = bisect_left(times, at + SECOND), bisect_right(times, at + DAY)
            if start == end:
                continue
            insort(seen, at)
            if amount is not None:
                top, bottom = amount.as_integer_ratio()
                hour.add(start, bisect_right(times, at + HOUR), top * PARTS // bottom)
                day.add(start, end, top * PARTS // bottom)
            if terminal is not None:
                # The terminal counts once: only where its neighbours in time do not reach already.
                visits = seen_at[terminal]
                i = bisect_left(visits, at)
                if i:
                    start = max(start, bisect_right(times, visits[i - 1] + DAY))
                if i < len(visits):
                    end = min(end, bisect_left(times, visits[i] + SECOND))
                if start < end:
                    terminals.add(start, end, 1)
                visits.insert(i, at)
    return out


def days_reached(rows: DataFrame) -> DataFrame:
    """``rows`` once for each day (``_day``) on which they can count: their own and the next."""
    day = F.to_date("tx_datetime")
    return rows.where("customer_id IS NOT NULL AND tx_datetime IS NOT NULL").withColumn("_day", F.explode(F.array(day, F.date_add(day, 1))))


def recent_activity(live: DataFrame, history: DataFrame, days: DataFrame) -> DataFrame:
    """Features of the live transactions on the given days of customers, ``days(customer_id, _day)``.

    All of ``history`` counts as known; a live row counts for those with a later ``received_at``. One task handles
    a customer's rows of two days.
    """
    amount = F.when(F.abs("tx_amount") < float("inf"), F.col("tx_amount")).alias("tx_amount")
    common = ["customer_id", "tx_datetime", "terminal_id", amount]
    rows = live.select("transaction_id", F.unix_micros("received_at").alias("received"), *common).unionByName(
        history.select(F.lit(None).cast("long").alias("transaction_id"), F.lit(BEFORE_ALL).cast("long").alias("received"), *common))
    own = F.col("transaction_id").isNotNull() & (F.to_date("tx_datetime") == F.col("_day"))
    # Most of the history lies on other days; it is left out before rows are shuffled by customer.
    asked = F.broadcast(days.select("_day").distinct())
    placed = days_reached(rows).join(asked, "_day", "left_semi").join(days, ["customer_id", "_day"], "left_semi").select(
        "customer_id", "_day", "received", F.unix_micros("tx_datetime").alias("at"), "transaction_id", "terminal_id", "tx_amount", own.alias("own"))
    names = ["customer_id", "transaction_id", "at", *FEATURES]
    kinds = ["long", "long", "long", *FEATURES.values()]
    arrow = pa.schema([(name, pa.int64() if kind == "long" else pa.float64()) for name, kind in zip(names, kinds)])

    def of_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        every = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (customer, _), group in groupby(every, key=lambda r: r[:2]):
            found += [(customer, *features) for features in activity_before([r[2:] for r in group])]
            if len(found) >= SENT_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)

    # Most customers have a few rows a day: a call of Python for each would take far longer than the work in it.
    together = placed.repartition("customer_id", "_day").sortWithinPartitions("customer_id", "_day")
    return together.mapInArrow(of_days, ", ".join(map(" ".join, zip(names, kinds)))).select(
        "transaction_id", "customer_id", F.timestamp_micros("at").alias("tx_datetime"), *FEATURES)
