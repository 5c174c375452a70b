"""Time buckets and durations.

The session time zone is UTC (see ``tickflow.session``); a ``zone`` argument
shifts bucket boundaries to that zone's wall clock and reports each bucket
as the instant it starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_utc(zone: str | None) -> bool:
    return zone is None or zone.upper() in ("UTC", "Z", "+00:00", "ETC/UTC", "GMT")


def hour_bucket(ts, zone: str | None = None) -> Column:
    """Start instant of the hour holding ``ts`` on the wall clock of ``zone``."""
    if _is_utc(zone):
        return F.date_trunc("hour", _col(ts))
    local = F.from_utc_timestamp(_col(ts), zone)
    return F.to_utc_timestamp(F.date_trunc("hour", local), zone)


def local_date(ts, zone: str | None = None) -> Column:
    """Calendar date of ``ts`` on the wall clock of ``zone``."""
    if _is_utc(zone):
        return F.to_date(_col(ts))
    return F.to_date(F.from_utc_timestamp(_col(ts), zone))


def zone_midnight(day: dt.date, zone: str | None = None) -> Column:
    """The instant a calendar day starts in ``zone``, as a literal column."""
    start = F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp")
    if _is_utc(zone):
        return start
    return F.to_utc_timestamp(start, zone)


def latency_ms(start, end) -> Column:
    """Whole milliseconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    # `%` keeps the dividend's sign, so this truncates toward zero.
    return ((micros - micros % 1000) / 1000).cast("long")
