"""Validity rules for the cells that the fill replaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_terminal(c: Column) -> Column:
    """A terminal is valid when present and not negative; terminal 0 is valid."""
    return c.isNotNull() & (c >= 0)


def valid_amount(c: Column) -> Column:
    """An amount is valid when present, a number, and above zero; zero is invalid."""
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def invalid_terminal(c: Column) -> Column:
    return ~F.coalesce(valid_terminal(c), F.lit(False))


def invalid_amount(c: Column) -> Column:
    return ~F.coalesce(valid_amount(c), F.lit(False))


def cents(c: Column) -> Column:
    """Amount rounded half up to cents, as an exact decimal for sums. NaN gives NULL;
    an amount too large for 26 digits before the point is an error, never left out."""
    return F.when(~F.isnan(c), F.round(c, 2).cast("decimal(28,2)"))
