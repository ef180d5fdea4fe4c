"""Station selections: which stations a product, feed or job applies to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.plans.common import as_datetime, date_lit

# Inventory modes each product draws on.
PRODUCT_MODES: dict[str, tuple[str, ...]] = {
    "hourly": ("H", "P"),
    "daily": ("D", "H", "P"),
    "monthly": ("M", "D", "H", "P"),
    "hourly_obs": ("H",),
    "daily_obs": ("D", "H"),
    "monthly_obs": ("M", "D", "H"),
}


def stations_with_data(spark: SparkSession, stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """(product, id, tz) for stations holding an inventory row of a mode the product draws on."""
    pairs = spark.createDataFrame([(p, m) for p, ms in PRODUCT_MODES.items() for m in ms], "product string, mode string")
    covered = inventory.select("station", "mode").join(F.broadcast(pairs), "mode").select("product", "station").distinct()
    return covered.join(stations.select(F.col("id").alias("station"), "tz"), "station") \
        .select("product", F.col("station").alias("id"), "tz")


def _ids_with(inventory: DataFrame, modes, end_from=None, end_after=None) -> DataFrame:
    inv = inventory.filter(F.col("mode").isin(*modes))
    if end_from is not None:
        inv = inv.filter(F.col("end") >= date_lit(end_from))
    if end_after is not None:
        inv = inv.filter(F.col("end") > date_lit(end_after))
    return inv.select(F.col("station").alias("id"))


def live_stations(stations: DataFrame, inventory: DataFrame, as_of=None) -> DataFrame:
    """Stations whose hourly observations reach at least the date two days before ``as_of``."""
    since = (as_datetime(as_of) - dt.timedelta(days=2)).date()
    return stations.select("id").join(_ids_with(inventory, ("H",), end_from=since), "id", "left_semi")


def recent_stations(stations: DataFrame, inventory: DataFrame, as_of=None) -> DataFrame:
    """Stations with hourly or forecast coverage up to today that are not live."""
    today = as_datetime(as_of).date()
    cur = stations.select("id").join(_ids_with(inventory, ("H", "P"), end_from=today), "id", "left_semi")
    return cur.join(live_stations(stations, inventory, as_of), "id", "left_anti")


def forecast_stations(stations: DataFrame, inventory: DataFrame, as_of=None) -> DataFrame:
    """Positioned stations with hourly or daily observations within the last 1095 days."""
    since = (as_datetime(as_of) - dt.timedelta(days=1095)).date()
    placed = stations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                             & F.col("altitude").isNotNull())
    return placed.join(_ids_with(inventory, ("H", "D"), end_after=since), "id", "left_semi") \
        .select("id", "latitude", "longitude", "altitude", "mosmix")


def normals_stations(stations: DataFrame, inventory: DataFrame, normals: DataFrame) -> DataFrame:
    """Stations with any coverage or with official normals."""
    ids = inventory.select(F.col("station").alias("id")).unionByName(normals.select(F.col("station").alias("id")))
    return stations.join(ids, "id", "left_semi").select("id", "latitude", "longitude", "altitude")


def feed_stations(stations: DataFrame) -> DataFrame:
    """(feed, id, identifier): MOSMIX and METAR by identifier, NWS for US airports, ECCC for Canada."""
    s = stations
    return (s.filter(F.col("mosmix").isNotNull()).select(F.lit("mosmix").alias("feed"), "id", F.col("mosmix").alias("identifier"))
            .unionByName(s.filter(F.col("icao").isNotNull()).select(F.lit("metar").alias("feed"), "id", F.col("icao").alias("identifier")))
            .unionByName(s.filter((F.col("country") == "US") & F.col("icao").isNotNull())
                         .select(F.lit("nws").alias("feed"), "id", F.col("icao").alias("identifier")))
            .unionByName(s.filter((F.col("country") == "CA") & F.col("national_id").isNotNull())
                         .select(F.lit("eccc").alias("feed"), "id", F.col("national_id").alias("identifier"))))


IDENTIFIER_KINDS = ("national", "wmo", "icao", "iata", "ghcn", "wban", "usaf", "mosmix")


def station_crosswalk(stations: DataFrame) -> DataFrame:
    """(station, kind, value) for every identifier a station carries."""
    cols = {k: ("national_id" if k == "national" else k) for k in IDENTIFIER_KINDS}
    long = stations.select(F.col("id").alias("station"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in cols.items()])).alias("kv"))
    clean = F.trim(F.regexp_replace(F.trim(F.col("kv.value")), "^\\uFEFF", ""))
    return long.filter(F.col("kv.value").isNotNull()).select("station", F.col("kv.kind").alias("kind"), clean.alias("value"))


def station_page(stations: DataFrame, offset: int, size: int) -> DataFrame:
    """Ids at positions offset+1 .. offset+size of the id-ordered station list, with their zone."""
    return stations.select("id", "tz").orderBy("id").offset(offset).limit(size)
