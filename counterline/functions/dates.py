"""Calendar helpers over TIMESTAMP_NTZ columns that keep filters pushable.

``to_date(sold_at) BETWEEN a AND b`` wraps the column in a function, which a
Parquet scan cannot use; the equivalent half-open timestamp range
``a 00:00 <= sold_at < (b + 1) 00:00`` reaches the scan as pushed filters.

Stored times are UTC. ``tz`` names the clock by which days are told: a zone
(``America/Guatemala``) or a fixed offset (``-04:00``). A local day then runs
between two UTC times, 23 or 25 hours apart when clocks change.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def _zone(tz: str) -> dt.tzinfo:
    if tz[0] in "+-":
        hours, minutes = map(int, tz[1:].split(":"))
        offset = dt.timedelta(hours=hours, minutes=minutes)
        return dt.timezone(-offset if tz[0] == "-" else offset)
    return ZoneInfo(tz)


def day_start(day: dt.date, tz: str = "UTC") -> dt.datetime:
    """UTC time at which ``day`` begins on the clock of ``tz``."""
    local = dt.datetime(day.year, day.month, day.day, tzinfo=_zone(tz))
    return local.astimezone(dt.timezone.utc).replace(tzinfo=None)


def day_bounds(start: dt.date, end: dt.date, tz: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    """UTC times between which the days from ``start`` to ``end`` lie, the
    second excluded."""
    return day_start(start, tz), day_start(end + dt.timedelta(days=1), tz)


def on_days(col: str, start: dt.date, end: dt.date, tz: str = "UTC") -> Column:
    """``col``'s calendar date lies in [start, end]; NULL never matches."""
    first, after = day_bounds(start, end, tz)
    return (F.col(col) >= ntz(first)) & (F.col(col) < ntz(after))


def local_time(col: str, tz: str = "UTC") -> Column:
    """A stored time as the clock of ``tz`` showed it."""
    return F.col(col) if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col(col))


def calendar_day(col: str, tz: str = "UTC") -> Column:
    return F.to_date(local_time(col, tz))


def time_of_day(col: str, tz: str = "UTC") -> Column:
    """HH:mm:ss, fraction dropped."""
    return F.date_format(local_time(col, tz), "HH:mm:ss")
