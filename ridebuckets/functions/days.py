"""Pickup-time expressions: calendar day, hour, month and the date window.

Times are ``timestamp_ntz`` wall-clock values, so every derivation here is
free of the session time zone: 23:59:59 on the 31st stays on the 31st
whatever zone the cluster runs in.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The only accepted text form of a pickup time.
WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def as_date(value: str | _dt.date) -> _dt.date:
    """Accept ``'2025-01-31'`` or a ``date`` and return a ``date``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wallclock(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``.

    Anything else -- ISO ``T`` separators, US formats, impossible dates such
    as February 30th -- gives NULL instead of failing the job.
    """
    c = _col(text)
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def to_day(ts: str | Column, df: DataFrame | None = None) -> Column:
    """The calendar day of a timestamp, or of timestamp text.

    Timestamps (with or without zone) are cut with ``to_date``, which keeps
    the window filter pushable into Parquet. Text columns go through
    :func:`wallclock` first. Pass ``df`` so the column's type can be read.
    """
    c = _col(ts)
    if df is not None and isinstance(ts, str):
        dtype = df.schema[ts].dataType.typeName()
        if dtype == "string":
            return F.to_date(wallclock(c))
    return F.to_date(c)


def pickup_day(ts: str | Column = "tpep_pickup_datetime") -> Column:
    """Calendar day of the pickup time, named ``date``."""
    return F.to_date(_col(ts)).alias("date")


def pickup_hour(ts: str | Column = "tpep_pickup_datetime") -> Column:
    """Pickup time truncated to the start of its hour, named ``hour``.

    Built from the wall-clock fields rather than ``date_trunc``, which
    returns a zoned timestamp and would shift hours around a daylight
    saving change in the session zone.
    """
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    ).alias("hour")


def pickup_month(ts: str | Column = "tpep_pickup_datetime") -> Column:
    """First day of the pickup's calendar month, named ``month``."""
    return F.trunc(F.to_date(_col(ts)), "month").alias("month")


def within_days(ts: str | Column, start, end) -> Column:
    """True when the day of ``ts`` lies in ``[start, end]``; NULL times fail.

    Written as ``to_date(ts) BETWEEN start AND end`` on typed date
    literals: Catalyst rewrites it to a timestamp range that reaches the
    Parquet reader as pushed filters.
    """
    lo, hi = as_date(start), as_date(end)
    if hi < lo:
        raise ValueError(f"window end {hi} is before its start {lo}")
    return F.to_date(_col(ts)).between(F.lit(lo), F.lit(hi))


def event_time(ts: str | Column) -> Column:
    """A ``timestamp`` instant carrying the same wall clock as a ``timestamp_ntz``.

    Event-time watermarks need ``timestamp``; counting microseconds from the
    epoch in wall-clock terms and reading them back as UTC keeps day
    boundaries aligned with the ``timestamp_ntz`` days whatever the session
    zone.
    """
    micros = F.timestamp_diff(
        "MICROSECOND", F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), _col(ts)
    )
    return F.timestamp_micros(micros)
