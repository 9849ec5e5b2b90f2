"""Time arithmetic on UTC timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with the fraction; NULL if either is NULL.

    Computed from whole microseconds, so it is exact to the microsecond and
    negative when ``end`` precedes ``start``.
    """
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return F.date_trunc("hour", ts)


def hour_end(ts: Column) -> Column:
    """End of the UTC clock hour holding ``ts`` (the next hour boundary)."""
    return F.date_trunc("hour", ts) + F.expr("INTERVAL 1 HOUR")


def step_start(ts: Column, step_seconds: int) -> Column:
    """Start of the fixed-width step (aligned to the Unix epoch) holding ``ts``."""
    if step_seconds == 3600:
        return hour_start(ts)
    micros = F.lit(step_seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros) * micros)


_EPOCH = dt.datetime(1970, 1, 1)


def utc_from_micros(micros: int) -> dt.datetime:
    """A zoneless datetime in UTC; collected timestamps would be in the driver's zone."""
    return _EPOCH + dt.timedelta(microseconds=micros)


def micros_from_utc(when: dt.datetime) -> int:
    """Microseconds since the epoch of a zoneless datetime in UTC."""
    return (when - _EPOCH) // dt.timedelta(microseconds=1)
