"""Station catalogue: nested documents, the lite subset and the flat slim and lib files,
plus point-in-time snapshots of the station and coverage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.plans.inventory import refresh_inventory_wide, stored_inventory
from wxlake.sources.tables import Tables


def coverage_wide(inventory: DataFrame) -> DataFrame:
    """One row per station with start and end of every mode (one conditional aggregate)."""
    aggs = []
    for mode in ("P", "H", "D", "M", "N"):
        aggs += [F.min(F.when(F.col("mode") == mode, F.col("start"))).alias(f"{mode}_start"),
                 F.max(F.when(F.col("mode") == mode, F.col("end"))).alias(f"{mode}_end")]
    return inventory.groupBy("station").agg(*aggs)


def merged_names(name: F.Column, name_alt: F.Column) -> F.Column:
    """All names by language: the English name under 'en', the others from the alternative map."""
    others = F.map_filter(F.coalesce(name_alt, F.create_map().cast("map<string,string>")), lambda k, v: k != "en")
    return F.when(name.isNotNull(), F.map_concat(others, F.create_map(F.lit("en"), name))).otherwise(others)


def _range(start: str, end: str, years: bool) -> F.Column:
    if years:
        return F.struct(F.year(start).alias("start"), F.year(end).alias("end"))
    return F.struct(F.col(start).alias("start"), F.col(end).alias("end"))


def catalog_full(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    cov = coverage_wide(inventory).withColumnRenamed("station", "id")
    s = stations.join(cov, "id", "left")
    return s.select(
        "id",
        merged_names(F.col("name"), F.col("name_alt")).alias("name"),
        "country", "region",
        F.struct(F.col("national_id").alias("national"), "wmo", "icao").alias("identifiers"),
        F.struct("latitude", "longitude", F.col("altitude").alias("elevation")).alias("location"),
        F.col("tz").alias("timezone"),
        F.struct(_range("P_start", "P_end", False).alias("model"), _range("H_start", "H_end", False).alias("hourly"),
                 _range("D_start", "D_end", False).alias("daily"), _range("M_start", "M_end", True).alias("monthly"),
                 _range("N_start", "N_end", True).alias("normals")).alias("inventory"),
    )


def export_catalog_full(spark: SparkSession, root: str) -> DataFrame:
    """Nested catalogue document of every station: names, identifiers, location, zone, coverage."""
    t = Tables(spark, root)
    return catalog_full(t["stations"], stored_inventory(t))


def has_coverage(df: DataFrame) -> DataFrame:
    inv = F.col("inventory")
    return df.filter(inv["model"]["end"].isNotNull() | inv["hourly"]["end"].isNotNull()
                     | inv["daily"]["end"].isNotNull() | inv["monthly"]["end"].isNotNull()
                     | inv["normals"]["end"].isNotNull())


def export_catalog_lite(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue restricted to stations with any coverage range."""
    return has_coverage(export_catalog_full(spark, root))


SLIM_COLUMNS = ["id", "name", "country", "region", "wmo", "icao", "latitude", "longitude", "altitude", "timezone",
                "hourly_start", "hourly_end", "daily_start", "daily_end", "monthly_start", "monthly_end"]


def export_catalog_slim(spark: SparkSession, root: str) -> DataFrame:
    """Flat catalogue of stations with coverage."""
    lite = export_catalog_lite(spark, root)
    inv = F.col("inventory")
    return lite.select(
        "id", F.col("name")["en"].alias("name"), "country", "region",
        F.col("identifiers.wmo").alias("wmo"), F.col("identifiers.icao").alias("icao"),
        F.col("location.latitude").alias("latitude"), F.col("location.longitude").alias("longitude"),
        F.col("location.elevation").alias("altitude"), "timezone",
        inv["hourly"]["start"].alias("hourly_start"), inv["hourly"]["end"].alias("hourly_end"),
        inv["daily"]["start"].alias("daily_start"), inv["daily"]["end"].alias("daily_end"),
        inv["monthly"]["start"].alias("monthly_start"), inv["monthly"]["end"].alias("monthly_end"))


def export_catalog_lib(spark: SparkSession, root: str) -> DataFrame:
    """The first thirteen columns of the slim catalogue, as published for client libraries."""
    return export_catalog_slim(spark, root).select(*SLIM_COLUMNS[:13])


def publish_station_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish whole copies of the station table, the inventory and the wide coverage table.

    Each snapshot is staged and then replaces the previous one; a failed
    write leaves the previous snapshot readable.  Returns (snapshot, rows),
    counted from the published copies.
    """
    from wxlake.session import work_dir
    from wxlake.sources.sinks import publish_snapshot

    t = Tables(spark, root)
    out = out or work_dir(spark, "snapshots")
    frames = {"stations": t["stations"], "inventory": t["inventory"],
              "stations_inventory": refresh_inventory_wide(spark, root)}
    counts = []
    for name, df in frames.items():
        published = publish_snapshot(spark, df, f"{out}/{name}")
        counts.append((name, spark.read.parquet(published).count()))
    return spark.createDataFrame(counts, "snapshot string, rows bigint")
