"""Station selection jobs over the station table and the stored inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.model import FACT_TABLES
from wxlake.operators import selection
from wxlake.operators.fusion import stack
from wxlake.sources.tables import Tables


def stations_with_data(spark: SparkSession, root: str) -> DataFrame:
    """Stations each product is published for, by the inventory modes it draws on."""
    t = Tables(spark, root)
    return selection.stations_with_data(spark, t["stations"], t["inventory"])


def live_stations(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Stations with hourly observations up to at most two days before now."""
    t = Tables(spark, root)
    return selection.live_stations(t["stations"], t["inventory"], as_of)


def recent_stations(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Forecast-only stations: current hourly or model coverage, not live."""
    t = Tables(spark, root)
    return selection.recent_stations(t["stations"], t["inventory"], as_of)


def forecast_stations(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Stations to request point forecasts for."""
    t = Tables(spark, root)
    return selection.forecast_stations(t["stations"], t["inventory"], as_of)


def normals_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations to compute normals for."""
    t = Tables(spark, root)
    return selection.normals_stations(t["stations"], t["inventory"], t["normals_global"])


def feed_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations each feed or raw extract applies to."""
    return selection.feed_stations(Tables(spark, root)["stations"])


def station_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Provider identifiers per station, for matching feeds to stations."""
    return selection.station_crosswalk(Tables(spark, root)["stations"])


def station_page(spark: SparkSession, root: str, offset: int = 0, size: int = 10) -> DataFrame:
    """A stable slice of the id-ordered station list."""
    return selection.station_page(Tables(spark, root)["stations"], offset, size)


def distinct_stations(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, station) for every station present in each stored fact table."""
    t = Tables(spark, root)
    return stack([t[name].select(F.lit(name).alias("table_name"), "station").distinct() for name in FACT_TABLES])
