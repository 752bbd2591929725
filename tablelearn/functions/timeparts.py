"""UTC calendar parts of timestamps, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / MICROS_PER_DAY).cast("int"))


def utc_month(c) -> Column:
    """The first day (DATE) of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(c), "month")


def utc_micros(year: int, month: int, day: int) -> int:
    """Microseconds since the epoch of a UTC midnight."""
    t = dt.datetime(year, month, day, tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000
