"""Shared parameters and helpers of the product jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The data's "present" unless a caller passes another reference time.
DEFAULT_AS_OF = dt.datetime(2024, 6, 20, 0, 0)
FORECAST_DAYS = 10


def as_datetime(as_of) -> dt.datetime:
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime(as_of.year, as_of.month, as_of.day)


def ts_lit(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    d = value.date() if isinstance(value, dt.datetime) else value
    return F.lit(d.isoformat()).cast("date")


def horizon_time(as_of) -> dt.datetime:
    """Latest UTC time a product keeps: forecasts up to ten days ahead."""
    return as_datetime(as_of) + dt.timedelta(days=FORECAST_DAYS)


def horizon_date(as_of) -> dt.date:
    return (as_datetime(as_of) + dt.timedelta(days=FORECAST_DAYS)).date()
