"""Repair of transaction time text whose clock fields may overflow.

Raw times are meant as ``yyyy-MM-dd HH:mm:ss`` but clock fields overflow
(``24:00:00``, ``10:60:00``, ``23:59:60``, hours up to 71). The repair reads the
calendar date strictly, takes its midnight, and adds the clock fields as a
number of seconds, so every overflow carries into the next field in one step:
``24:00:00`` is the next midnight and ``23:59:60`` is too.

Arithmetic runs on ``TIMESTAMP_NTZ`` (wall clock, no zone), so no daylight-saving
shift can creep in; the result is cast to ``TIMESTAMP`` under the session time
zone, which jobs set to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: a date, optionally hours and minutes, optionally seconds with
# a fraction that is dropped. No trimming; anything else is NULL.
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( ([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2})(\.[0-9]+)?)?)?\z"

# Once the text has the accepted shape, its separators (space, colon, dot)
# are mapped to "-" and a split on that one character gives year, month, day,
# and then the clock fields that are present (a fraction comes last and is
# ignored). A one-character split needs no regular expression per row.
SEPARATORS = " :."


def fields(text: Column) -> Column:
    return F.split(F.translate(text, SEPARATORS, "-" * len(SEPARATORS)), "-")


def _part(parts: Column, i: int) -> Column:
    return F.get(parts, i).try_cast("int")


def clock_seconds(parts: Column) -> Column:
    """Seconds after midnight given by the clock fields (at most 99:99:99); absent fields are 0."""
    return (
        F.coalesce(_part(parts, 3), F.lit(0)) * 3600
        + F.coalesce(_part(parts, 4), F.lit(0)) * 60
        + F.coalesce(_part(parts, 5), F.lit(0))
    )


def calendar_midnight(parts: Column) -> Column:
    """Midnight (``TIMESTAMP_NTZ``) of the date fields, NULL unless they form a real date."""
    return F.try_make_timestamp_ntz(_part(parts, 0), _part(parts, 1), _part(parts, 2), F.lit(0), F.lit(0), F.lit(0))


def repair_timestamp_ntz(text: Column) -> Column:
    """Repaired wall-clock time as ``TIMESTAMP_NTZ``; NULL for malformed text.

    Most times need no repair. Spark's own cast reads those many times faster than field by field, so only what it
    refuses is taken apart. It would keep a fraction, so text with a dot is always taken apart.
    """
    parts = fields(text)
    sound = F.when(~text.contains("."), text.try_cast("timestamp_ntz"))
    return F.when(
        text.rlike(TIMESTAMP_TEXT), F.coalesce(sound, F.timestamp_add("SECOND", clock_seconds(parts), calendar_midnight(parts)))
    )


def repair_timestamp(text: Column) -> Column:
    """Repaired time as ``TIMESTAMP``; NULL for malformed text and for NULL."""
    return repair_timestamp_ntz(text).cast("timestamp")


def month_key(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM")
