"""Strict text-to-value parsing as built-in expressions (no Python UDFs).

Tracker and spend exports carry numbers as text with junk tokens such as
'', 'nan', 'NA', '\\N', '-' or '12a'. Spark's casts trim white space and
accept signs loosely, so every parse first checks the exact shape with a
regular expression and then uses ``try_cast`` for the range check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_DIGITS = r"\A-?[0-9]+\z"
_DIGITS = r"\A[0-9]+\z"
_ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """'' becomes NULL; every other value is kept byte for byte."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def signed_int(c: str | Column, type_name: str) -> Column:
    """The number when the whole text is an optional '-' and decimal digits
    within ``type_name``'s range, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast(type_name))


def unsigned_int(c: str | Column, type_name: str) -> Column:
    """The number when the text is only decimal digits within range, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(_DIGITS), c.try_cast(type_name))


def iso_day(c: str | Column) -> Column:
    """A date when the text is exactly YYYY-MM-DD and a real calendar day."""
    c = col_of(c)
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def numeric_id(c: str | Column) -> Column:
    """Order key for unsigned 64-bit ids held as text (they overflow bigint)."""
    c = col_of(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("decimal(20,0)"))


def local_time(c: str | Column, offset_hours: int) -> Column:
    """Naive UTC wall clock to naive local wall clock by a fixed offset."""
    return col_of(c) + F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in seconds with microsecond fractions kept."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(1_000_000.0)


def prefixed(prefix: str, c: str | Column) -> Column:
    """prefix + value, NULL when the value is NULL."""
    return F.concat(F.lit(prefix), col_of(c))


def wall_clock(moment: dt.datetime) -> Column:
    """A naive local time as a literal that no time zone shifts."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
