"""Reading metric push values: text in, typed values out, unreadable as NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizreg.layout import DOUBLE_KEYS, INTEGER_KEYS, TIMESTAMP_KEYS

ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_timestamp(v: Column) -> Column:
    """ISO-8601 ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` text (blanks trimmed) as timestamp_ntz."""
    t = F.trim(v)
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def read_integer(v: Column, dtype: str = "bigint") -> Column:
    t = F.trim(v)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(dtype))


def read_double(v: Column) -> Column:
    """A finite decimal number; 'NaN', infinities and other text give NULL."""
    t = F.trim(v)
    d = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def value_readable(key: Column, value: Column) -> Column:
    """Whether a non-NULL value reads as its key requires (NULL values count as readable)."""
    return (
        value.isNull()
        | (key.isin(*TIMESTAMP_KEYS) & read_timestamp(value).isNotNull())
        | (key.isin(*INTEGER_KEYS) & read_integer(value).isNotNull())
        | (key.isin(*DOUBLE_KEYS) & read_double(value).isNotNull())
    )


def seconds_between(start: Column, end: Column) -> Column:
    """End minus start in seconds, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)
