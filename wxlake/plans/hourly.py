"""Fused hourly product: five hourly sources per station and UTC hour, with provenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.convert import dew_point
from wxlake.functions.flags import letter
from wxlake.functions.timefn import hour_start, micros_into_hour
from wxlake.model import (HOURLY_CONTRIBUTES, HOURLY_FUSED_MEASURES, HOURLY_LETTERS, HOURLY_TABLES,
                          MEASURE_TYPES, OBSERVATION_TABLES, SOURCE_BITS)
from wxlake.operators.fusion import fuse, stack
from wxlake.plans.common import as_datetime, horizon_time, ts_lit
from wxlake.sources.tables import Tables

# Microseconds in an hour: a source's rank dominates the report's offset in its hour.
HOUR_MICROS = 3_600_000_000


def tagged_hours(tables: Tables, sources=HOURLY_TABLES, time_filter: Column | None = None) -> DataFrame:
    """Each source's rows projected onto the fused layout, with its source bit and ordering.

    ``ord`` ranks by source priority first and by the report's offset within
    its UTC hour second, so the earliest report of the best source wins.
    Dew point is derived per source row, before fusion.
    """
    frames = []
    for name in sources:
        df = tables[name]
        if time_filter is not None:
            df = df.filter(time_filter)
        gives = HOURLY_CONTRIBUTES[name]
        cols = [F.col("station"), F.col("time")]
        for m in HOURLY_FUSED_MEASURES:
            if m == "dwpt":
                cols.append(dew_point("temp", "rhum").alias("dwpt"))
            elif m in gives:
                cols.append(F.col(m))
            else:
                cols.append(F.lit(None).cast(MEASURE_TYPES[m]).alias(m))
        cols.append(F.lit(SOURCE_BITS[name]).alias("src"))
        frames.append(df.select(*cols))
    out = stack(frames)
    return (out.withColumn("hour_ts", hour_start("time"))
               .withColumn("ord", F.col("src").cast("long") * F.lit(HOUR_MICROS) + micros_into_hour("time")))


def fused_hours(tables: Tables, sources=HOURLY_TABLES, time_filter: Column | None = None,
                together: dict[str, Column] | None = None) -> DataFrame:
    """One row per station and UTC hour holding any source row.

    Columns: station, hour_ts, first_time (earliest report), the eleven
    measures and ``<measure>__src`` (winning source bit, NULL with the value).
    Hours that are equal in the columns ``together``, made from station and
    hour_ts, come out of one task.
    """
    rows = tagged_hours(tables, sources, time_filter).withColumns(together or {})
    return fuse(rows, ["station", "hour_ts"], HOURLY_FUSED_MEASURES,
                extra=[F.min("time").alias("first_time")], together=together or ())


def mode_filter(mode: str, as_of) -> Column:
    """Time range of a publishing mode: ``recent`` from 1 January of last year, ``all`` from 1890,
    both to the end of next year and at most ten days past ``as_of``."""
    now = as_datetime(as_of)
    first_year = now.year - 1 if mode in ("recent", "live") else 1890
    lo = dt.datetime(first_year, 1, 1)
    hi = dt.datetime(now.year + 1, 12, 31, 23, 59, 59)
    t = F.col("time")
    return (t >= ts_lit(lo)) & (t <= ts_lit(hi)) & (t <= ts_lit(horizon_time(as_of)))


def hourly_layout(fused: DataFrame, with_flags: bool = True) -> DataFrame:
    cols = [F.col("station"), F.to_date("hour_ts").alias("date"), F.hour("hour_ts").alias("hour")]
    cols += [F.col(m) for m in HOURLY_FUSED_MEASURES]
    if with_flags:
        cols += [letter(f"{m}__src", HOURLY_LETTERS).alias(f"{m}_flag") for m in HOURLY_FUSED_MEASURES]
    return fused.select(*cols)


def export_hourly(spark: SparkSession, root: str, as_of=None, mode: str = "recent") -> DataFrame:
    """Five hourly sources fused per station and UTC hour (national, isd, synop, metar, model),
    with the source letter of every value."""
    tables = Tables(spark, root)
    return hourly_layout(fused_hours(tables, HOURLY_TABLES, mode_filter(mode, as_of)))


def export_hourly_all(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The fused hourly product over the whole history."""
    return export_hourly(spark, root, as_of, mode="all")


def export_hourly_obs(spark: SparkSession, root: str, as_of=None, mode: str = "recent") -> DataFrame:
    """Legacy hourly observations: the four observation sources fused, no model and no flags."""
    tables = Tables(spark, root)
    if mode == "all":
        flt = F.col("time") <= ts_lit(horizon_time(as_of))
    else:
        flt = mode_filter(mode, as_of)
    return hourly_layout(fused_hours(tables, OBSERVATION_TABLES, flt), with_flags=False)
