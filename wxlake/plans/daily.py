"""Daily product: national daily, then GHCN, then gated rollups of fused hours, with provenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.flags import bit, letters
from wxlake.functions.timefn import to_local
from wxlake.model import DAILY_LETTERS, DAILY_MEASURES, HOURLY_TABLES, MEASURE_TYPES, SOURCE_BITS, TABLES
from wxlake.operators.fusion import stack
from wxlake.operators.quality import core_present
from wxlake.operators.rollup import day_sums, gated_days
from wxlake.plans.common import date_lit, horizon_date, ts_lit
from wxlake.plans.hourly import fused_hours
from wxlake.session import join_dimension
from wxlake.sources.tables import Tables

DAY_TYPES = {m: MEASURE_TYPES[m] for m in DAILY_MEASURES}


def station_zones(tables: Tables) -> DataFrame:
    """(station, tz) for stations with a zone; a station without one gets no local days."""
    return tables["stations"].filter(F.col("tz").isNotNull()).select(F.col("id").alias("station"), "tz")


def hours_prefilter(as_of) -> "F.Column":
    """UTC times that can fall on a local day up to the horizon (zones lie within ±14 h)."""
    last = dt.datetime.combine(horizon_date(as_of) + dt.timedelta(days=2), dt.time())
    return F.col("time") < ts_lit(last)


def summed_hours(tables: Tables, as_of=None, sources=HOURLY_TABLES) -> DataFrame:
    """Fused hours summed up per station and local day; a fused hour is dated by its earliest report."""
    fused = fused_hours(tables, sources, hours_prefilter(as_of))
    zoned = join_dimension(fused, station_zones(tables), "station")
    zoned = zoned.withColumn("date", F.to_date(to_local("first_time", "tz")))
    return day_sums(zoned, ["station", "date"], with_masks=True)


def daily_source(tables: Tables, name: str, as_of) -> DataFrame:
    """A stored daily table as a candidate: its measures with a one-source mask each."""
    df = tables[name].filter(F.col("date") <= date_lit(horizon_date(as_of)))
    have = TABLES[name].measures
    cols = [F.col("station"), F.col("date")]
    for m in DAILY_MEASURES:
        v = F.col(m) if m in have else F.lit(None).cast(DAY_TYPES[m])
        cols.append(v.alias(m))
        cols.append(F.when(v.isNotNull(), bit(SOURCE_BITS[name])).alias(f"{m}__mask"))
    return df.select(*cols)


def fuse_ranked(cands: DataFrame, keys: list[str], measures) -> DataFrame:
    """Per key and measure the non-NULL value of the lowest ``rank``, with that candidate's mask."""
    aggs = []
    for m in measures:
        o = F.when(F.col(m).isNotNull(), F.col("rank"))
        aggs += [F.min_by(m, o).alias(m), F.min_by(f"{m}__mask", o).alias(f"{m}__mask")]
    return cands.repartition(*keys).groupBy(*keys).agg(*aggs)


def daily_masks(spark: SparkSession, root: str, as_of=None, min_count: int = 23, tables=None, hours: DataFrame | None = None) -> DataFrame:
    """The fused daily product with source masks instead of letters (shared by the monthly product).

    ``tables`` may supply the input frames by table name instead of ``root``, and ``hours`` their ``summed_hours``.
    """
    tables = tables if tables is not None else Tables(spark, root)
    hours = hours if hours is not None else summed_hours(tables, as_of)
    rolled = gated_days(hours, ["station", "date"], min_count, with_masks=True).filter(F.col("date") <= date_lit(horizon_date(as_of)))
    cands = stack([
        daily_source(tables, "daily_national", as_of).withColumn("rank", F.lit(0)),
        daily_source(tables, "daily_ghcn", as_of).withColumn("rank", F.lit(1)),
        rolled.withColumn("rank", F.lit(2)),
    ])
    return fuse_ranked(core_present(cands), ["station", "date"], DAILY_MEASURES)


def daily_layout(d: DataFrame) -> DataFrame:
    """Masks rendered as the daily product's letters."""
    cols = [F.col("station"), F.col("date")]
    cols += [F.col(m).cast(DAY_TYPES[m]).alias(m) for m in DAILY_MEASURES]
    cols += [F.when(F.col(m).isNotNull(), letters(f"{m}__mask", DAILY_LETTERS)).alias(f"{m}_flag")
             for m in DAILY_MEASURES]
    return d.select(*cols)


def export_daily(spark: SparkSession, root: str, as_of=None, hours: DataFrame | None = None) -> DataFrame:
    """Per station and local day: daily national (A), GHCN (B), then gated rollups of fused hours
    (C..G by hourly source), each value with the letters of the sources behind it."""
    return daily_layout(daily_masks(spark, root, as_of, min_count=23, hours=hours))
