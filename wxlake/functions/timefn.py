"""Time keys.  Timestamps are zone-less UTC; local times use a per-row IANA zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local(ts, tz) -> Column:
    """UTC wall time to the station's local wall time (independent of the session zone)."""
    return F.convert_timezone(F.lit("UTC"), _col(tz), _col(ts))


def to_utc(ts, tz) -> Column:
    """Local wall time to UTC; a repeated hour takes its first occurrence, a skipped one moves forward."""
    return F.convert_timezone(_col(tz), F.lit("UTC"), _col(ts))


def hour_start(ts) -> Column:
    return F.date_trunc("HOUR", _col(ts))


def micros_into_hour(ts) -> Column:
    """Microseconds since the top of the hour, as a long."""
    t = _col(ts)
    secs = F.date_part(F.lit("SECOND"), t)  # seconds with microsecond fraction
    return F.minute(t).cast("long") * F.lit(60_000_000) + (secs * F.lit(1_000_000)).cast("long")


def days_in_month(year, month) -> Column:
    return F.dayofmonth(F.last_day(F.make_date(_col(year), _col(month), F.lit(1))))
