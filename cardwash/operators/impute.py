"""Filling invalid terminals and amounts from an ordered chain of profiles.

Each row's terminal (amount) is replaced by the first *valid* candidate of the
chain: its own value, then each source in order. Customer sources are joined
on ``customer_id`` (a left join, so NULL and unknown customers keep their
rows); global sources are one-row tables whose two values are read once and
inlined as constants, so each is computed once and the fill stays a
projection.

Customer profiles grow with the number of customers, so no broadcast is
forced: adaptive execution picks a broadcast when the profile is small at run
time and otherwise a sort-merge join whose skewed partitions (a corporate
card, or the NULL customers of an incremental batch) it splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwash.functions.validity import valid_amount, valid_terminal

CUSTOMER = "customer_id"
TERMINAL = "terminal_id"
AMOUNT = "tx_amount"

# Names of the fill classes, by position in the chain.
KEPT = "kept"
UNFILLED = "unfilled"


@dataclass(frozen=True)
class FillSource:
    """One link of the fill chain.

    ``kind`` is ``"customer"`` for a table keyed by ``customer_id`` with
    ``terminal_id`` and ``median_amount``, or ``"global"`` for a one-row table
    with ``most_freq_terminal`` and ``median_amount``.
    """

    name: str
    kind: str
    table: DataFrame


def customer_source(name: str, table: DataFrame) -> FillSource:
    return FillSource(name, "customer", table)


def global_source(name: str, table: DataFrame) -> FillSource:
    return FillSource(name, "global", table)


def global_values(table: DataFrame) -> tuple[int | None, float | None]:
    """The terminal and median of a one-row global profile (NULLs if it is empty).

    The table is an aggregate of one row, so reading it on the driver moves
    two numbers; the fill then inlines them as constants.
    """
    rows = table.select(F.col("most_freq_terminal").cast("bigint"), F.col("median_amount").cast("double")).limit(2).collect()
    if len(rows) > 1:
        raise ValueError("a global fill profile must have exactly one row")
    if not rows:
        return None, None
    return rows[0][0], rows[0][1]


def _first_valid(candidates: list[Column], valid) -> tuple[Column, Column]:
    value = F.coalesce(*[F.when(valid(c), c) for c in candidates])
    source = None
    for i, c in enumerate(candidates):
        source = F.when(valid(c), F.lit(i)) if source is None else source.when(valid(c), F.lit(i))
    return value, source


def fill_invalid(rows: DataFrame, sources: list[FillSource], with_sources: bool = False) -> DataFrame:
    """Fill invalid terminals and amounts; keeps the row count and column order.

    With ``with_sources`` two columns are added, ``terminal_source`` and
    ``amount_source``: ``kept``, the name of the source used, or ``unfilled``.
    """
    columns = rows.columns
    joined = rows
    terminal_candidates: list[Column] = [F.col(TERMINAL)]
    amount_candidates: list[Column] = [F.col(AMOUNT)]
    for i, source in enumerate(sources):
        t_name, a_name = f"_fill_terminal_{i}", f"_fill_amount_{i}"
        if source.kind == "customer":
            profile = source.table.select(
                F.col(CUSTOMER), F.col(TERMINAL).alias(t_name), F.col("median_amount").alias(a_name)
            )
            joined = joined.join(profile, CUSTOMER, "left")
            terminal_candidates.append(F.col(t_name))
            amount_candidates.append(F.col(a_name))
        elif source.kind == "global":
            terminal_value, amount_value = global_values(source.table)
            terminal_candidates.append(F.lit(terminal_value).cast("bigint"))
            amount_candidates.append(F.lit(amount_value).cast("double"))
        else:
            raise ValueError(f"unknown fill source kind {source.kind!r}")
    terminal, terminal_from = _first_valid(terminal_candidates, valid_terminal)
    amount, amount_from = _first_valid(amount_candidates, valid_amount)
    names = [KEPT] + [s.name for s in sources]
    replaced = {TERMINAL: terminal.alias(TERMINAL), AMOUNT: amount.alias(AMOUNT)}
    out = [replaced.get(c, F.col(c)) for c in columns]
    if with_sources:
        out += [_label(terminal_from, names).alias("terminal_source"), _label(amount_from, names).alias("amount_source")]
    return joined.select(*out)


def fill_stored(rows: DataFrame, sources: list[FillSource], with_sources: bool = False) -> DataFrame:
    """As :func:`fill_invalid`, for stored rows, which are read twice: only rows with something to fill meet the profiles.

    So most rows are not shuffled, and those of a busy customer do not gather in one task.
    """
    whole = F.coalesce(valid_terminal(F.col(TERMINAL)) & valid_amount(F.col(AMOUNT)), F.lit(False))
    return fill_invalid(rows.where(whole), [], with_sources).unionByName(fill_invalid(rows.where(~whole), sources, with_sources))


def _label(index: Column, names: list[str]) -> Column:
    label = F.lit(UNFILLED)
    for i in reversed(range(len(names))):
        label = F.when(index == i, F.lit(names[i])).otherwise(label)
    return label
