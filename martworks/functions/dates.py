"""Date and time column helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``, fractions dropped toward zero."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.when(micros >= 0, F.floor(micros / _MICROS_PER_SECOND)).otherwise(
        F.ceil(micros / _MICROS_PER_SECOND)
    ).cast("long")


def as_date(value: dt.date | str | None) -> dt.date:
    """A fixed reference date; jobs take it as a parameter and never read the clock."""
    if value is None:
        raise ValueError("an as_of date is required")
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_key(d: Column | str) -> Column:
    """The date written as yyyyMMdd, read as a number (2024-02-29 gives 20240229)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def weekday_name(d: Column | str) -> Column:
    """English weekday name with a capital first letter."""
    return F.date_format(_col(d), "EEEE")
