"""Column expressions that type raw text cells.

Every rule runs inside the JVM (regular expressions, ``try_cast``), so casting a
column costs one projection and keeps whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer text: optional sign and ASCII digits, optionally a dot and digits
# whose fraction is dropped (007 -> 7, 12.7 -> 12, -3.9 -> -3).
INTEGER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"
# Decimal text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Characters trimmed from both ends of a numeric cell.
PAD_CHARACTERS = " \t"


def trim_pad(c: Column) -> Column:
    """Remove surrounding spaces and tabs."""
    return F.trim(c, F.lit(PAD_CHARACTERS))


def _cast_plain(c: Column, dtype: T.DataType, otherwise: Column) -> Column:
    """The number in ``c`` where Spark writes that number as just this text, as most cells are; else ``otherwise``.

    So only unusual text is matched with a regular expression, which takes several times as long.
    """
    value = c.try_cast(dtype)
    return F.when(value.cast("string") == c, value).otherwise(otherwise)


def parse_integer(c: Column, dtype: T.DataType = T.LongType()) -> Column:
    """Integer part of integer text, or NULL if the text is not a number or
    the value is out of range of ``dtype``."""
    # No match gives "", and that NULL.
    return _cast_plain(c, dtype, F.regexp_extract(trim_pad(c), INTEGER_TEXT, 1).try_cast(dtype))


def parse_decimal(c: Column) -> Column:
    """DOUBLE value of finite decimal text; NaN, infinities and other text give NULL."""
    value = _cast_plain(c, T.DoubleType(), F.regexp_extract(trim_pad(c), DECIMAL_TEXT, 0).try_cast(T.DoubleType()))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def cast_text(c: Column, dtype: T.DataType) -> Column:
    """Type one text cell by its declared type."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return parse_integer(c, dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        value = parse_decimal(c)
        return value if isinstance(dtype, T.DoubleType) else value.cast(dtype)
    return c.try_cast(dtype)
