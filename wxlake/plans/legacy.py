"""Legacy products: each hourly source rolled up alone per local day, then fused without flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.timefn import to_local
from wxlake.model import DAILY_MEASURES, MEASURE_TYPES, OBSERVATION_TABLES, TABLES
from wxlake.operators.fusion import stack
from wxlake.operators.quality import core_present
from wxlake.operators.rollup import day_rollup, month_rollup
from wxlake.plans.common import date_lit, horizon_date
from wxlake.plans.daily import hours_prefilter, station_zones
from wxlake.plans.monthly import month_start_ok
from wxlake.session import small_dimension
from wxlake.sources.tables import Tables

LEGACY_MONTH_MEASURES = ("tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun")
LEGACY_DAY_TYPES = dict({m: MEASURE_TYPES[m] for m in DAILY_MEASURES}, wdir=MEASURE_TYPES["wspd"])


def source_day_rollup(tables: Tables, name: str, as_of, min_reports: int = 24,
                      zones: DataFrame | None = None) -> DataFrame:
    """One hourly source rolled up alone per station and local date of each report.

    Gates count reports, not distinct hours.  A table holds one row per station and time, as upserts keep it.
    ``zones`` may pass the (station, tz) dimension already size-checked.
    """
    df = tables[name].filter(hours_prefilter(as_of))
    measures = [m for m in TABLES[name].measures if m in ("temp", "prcp", "snow", "wdir", "wspd", "wpgt", "pres")]
    df = df.select("station", "time", *measures)
    zones = small_dimension(station_zones(tables)) if zones is None else zones
    zoned = df.join(zones, "station").withColumn("date", F.to_date(to_local("time", "tz")))
    return day_rollup(zoned, ["station", "date"], min_reports, with_masks=False, wdir_integer=False)


def _daily_candidate(tables: Tables, name: str) -> DataFrame:
    have = TABLES[name].measures
    return tables[name].select("station", "date", *[
        (F.col(m) if m in have else F.lit(None)).cast(LEGACY_DAY_TYPES[m]).alias(m) for m in DAILY_MEASURES])


def legacy_days(spark: SparkSession, root: str, as_of, hourly_sources, require_core: bool) -> DataFrame:
    """Daily candidates (national, GHCN, then each hourly source alone) fused by rank."""
    tables = Tables(spark, root)
    frames = [_daily_candidate(tables, "daily_national").withColumn("rank", F.lit(0)),
              _daily_candidate(tables, "daily_ghcn").withColumn("rank", F.lit(1))]
    zones = small_dimension(station_zones(tables))
    for i, name in enumerate(hourly_sources):
        r = source_day_rollup(tables, name, as_of, zones=zones)
        frames.append(r.select("station", "date", *[F.col(m).cast(LEGACY_DAY_TYPES[m]).alias(m)
                                                     for m in DAILY_MEASURES]).withColumn("rank", F.lit(2 + i)))
    cands = stack(frames).filter(F.col("date") <= date_lit(horizon_date(as_of)))
    if require_core:
        cands = core_present(cands)
    return cands.groupBy("station", "date").agg(*[
        F.min_by(m, F.when(F.col(m).isNotNull(), F.col("rank"))).alias(m) for m in DAILY_MEASURES])


def export_daily_obs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Legacy daily product: both daily tables, then national, isd, synop and metar rolled up alone."""
    return legacy_days(spark, root, as_of, OBSERVATION_TABLES, require_core=True)


def _legacy_months(spark: SparkSession, root: str, as_of, hourly_sources) -> DataFrame:
    tables = Tables(spark, root)
    days = legacy_days(spark, root, as_of, hourly_sources, require_core=False)
    rebuilt = month_rollup(days, LEGACY_MONTH_MEASURES, with_masks=False, wdir_integer=False)
    official = tables["monthly_global"]
    ocols = ["station", "year", "month"] + [
        (F.col(m) if m in official.columns else F.lit(None)).cast(LEGACY_DAY_TYPES[m]).alias(m)
        for m in LEGACY_MONTH_MEASURES]
    cands = stack([official.select(*ocols).withColumn("rank", F.lit(0)),
                   rebuilt.select("station", "year", "month", *[F.col(m).cast(LEGACY_DAY_TYPES[m]).alias(m)
                                                                for m in LEGACY_MONTH_MEASURES])
                   .withColumn("rank", F.lit(1))])
    cands = core_present(cands).filter(month_start_ok(as_of))
    return cands.groupBy("station", "year", "month").agg(*[
        F.min_by(m, F.when(F.col(m).isNotNull(), F.col("rank"))).alias(m) for m in LEGACY_MONTH_MEASURES])


def export_monthly_obs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Legacy monthly product: official months, then complete months of per-source observation days."""
    return _legacy_months(spark, root, as_of, OBSERVATION_TABLES)


def export_monthly_full(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Legacy monthly product with the model as the last hourly source."""
    return _legacy_months(spark, root, as_of, OBSERVATION_TABLES + ("hourly_model",))
