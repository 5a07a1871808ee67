"""Strict reading of text dates and minute-precision times.

Spark's casts are lenient: ``'2020'`` and ``'2020-03-04 junk'`` become dates
even in ANSI mode. These readers accept only the declared shape, with
two-digit fields, no spaces or extra characters, a real calendar date and a
time from 00:00 to 23:59; anything else reads as null and the row is kept.
Times become ``timestamp_ntz``: the value equals the wall-clock text, no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grainline.model import DATE, MINUTE

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MINUTE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date, null unless it names a real day."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def strict_minute(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm`` text to a timestamp_ntz, null unless valid."""
    c = _col(c)
    parts = [F.substring(c, start, length).cast("int")
             for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]
    return F.when(c.rlike(MINUTE_SHAPE),
                  F.try_make_timestamp_ntz(*parts, F.lit(0)))


def strict_parse(c: str | Column, pattern: str) -> Column:
    if pattern == DATE:
        return strict_date(c)
    if pattern == MINUTE:
        return strict_minute(c)
    raise ValueError(f"unsupported text date pattern {pattern!r}")


def is_bad_text_date(c: str | Column, pattern: str) -> Column:
    """True for a non-null text that does not read under ``pattern``."""
    c = _col(c)
    return c.isNotNull() & strict_parse(c, pattern).isNull()


def month_start(d: Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(d), "month")


def weekday_sunday0(ts: Column) -> Column:
    """Day of week numbered 0 for Sunday through 6 for Saturday."""
    return F.dayofweek(ts) - 1
