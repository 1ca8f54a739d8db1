"""Calendar expressions on time-zone-free timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def lookback_cutoff(as_of: str | dt.date, days: int) -> Column:
    """Midnight ``days`` days before ``as_of``, as a timestamp_ntz literal.

    A literal (not ``current_date``) so the filter folds to a constant and
    reaches the Parquet scan; callers pin ``as_of`` for repeatable reports.
    """
    cut = dt.datetime.combine(as_date(as_of) - dt.timedelta(days=days), dt.time())
    return F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")


def ntz(value: str | dt.datetime) -> Column:
    """A timestamp_ntz literal."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def month_start(c: str | Column) -> Column:
    """First day of the calendar month, as a date (no time zone involved)."""
    return F.trunc(F.to_date(c), "month")


def day_of(c: str | Column) -> Column:
    """Calendar date of a timestamp_ntz."""
    return F.to_date(c)


def micros_between(earlier: str | Column, later: str | Column) -> Column:
    """Microseconds from one timestamp_ntz to another as a long; no time zone and no rounding is involved."""
    earlier, later = (F.col(c) if isinstance(c, str) else c for c in (earlier, later))
    days, hours, minutes, seconds = (F.extract(F.lit(part), later - earlier) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    whole = ((days.cast("long") * 24 + hours) * 60 + minutes) * 60_000_000
    return whole + (seconds * 1_000_000).cast("long")
