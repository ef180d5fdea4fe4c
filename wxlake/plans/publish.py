"""Publishing jobs: products written as the files users download, in one distributed write each.

Station files are gzip CSV without header (NULL as an empty field), one
folder per station (and year for hourly and raw extracts), rows in time
order; flagged products also get the companion source map with the same
keys and flags in place of values.  Tables that replace stored ones are
published as versioned snapshots.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wxlake.plans import catalog, daily, hourly, inventory, legacy, monthly, raw
from wxlake.sources import sinks
from wxlake.sources.tables import Tables


def publish_hourly(spark: SparkSession, root: str, out: str, as_of=None, mode: str = "recent") -> None:
    """Fused hourly product per station and year, plus the whole history per station in mode ``all``."""
    h = hourly.export_hourly(spark, root, as_of, mode).withColumn("year", F.year("date")).persist()
    keys = ["station", "date", "hour"]
    sinks.write_yearly_csv(sinks.values_only(h), f"{out}/hourly", ["date", "hour"])
    sinks.write_yearly_csv(sinks.source_map(h, keys + ["year"]), f"{out}/hourly_map", ["date", "hour"])
    if mode == "all":
        sinks.write_station_csv(sinks.values_only(h).drop("year"), f"{out}/hourly_full", ["date", "hour"])
    h.unpersist()


def publish_daily(spark: SparkSession, root: str, out: str, as_of=None) -> None:
    d = daily.export_daily(spark, root, as_of).persist()
    sinks.write_station_csv(sinks.values_only(d), f"{out}/daily", ["date"])
    sinks.write_station_csv(sinks.source_map(d, ["station", "date"]), f"{out}/daily_map", ["date"])
    d.unpersist()


def publish_monthly(spark: SparkSession, root: str, out: str, as_of=None) -> None:
    m = monthly.export_monthly(spark, root, as_of).persist()
    sinks.write_station_csv(sinks.values_only(m), f"{out}/monthly", ["year", "month"])
    sinks.write_station_csv(sinks.source_map(m, ["station", "year", "month"]), f"{out}/monthly_map", ["year", "month"])
    m.unpersist()


def publish_normals(spark: SparkSession, root: str, out: str, as_of=None) -> None:
    sinks.write_station_csv(monthly.export_normals(spark, root, as_of), f"{out}/normals", ["start", "end", "month"])


def publish_legacy(spark: SparkSession, root: str, out: str, as_of=None) -> None:
    """Legacy hourly (per station and year), daily and monthly observation files."""
    h = hourly.export_hourly_obs(spark, root, as_of).withColumn("year", F.year("date"))
    sinks.write_yearly_csv(h, f"{out}/hourly_obs", ["date", "hour"])
    sinks.write_station_csv(legacy.export_daily_obs(spark, root, as_of), f"{out}/daily_obs", ["date"])
    sinks.write_station_csv(legacy.export_monthly_obs(spark, root, as_of), f"{out}/monthly_obs", ["year", "month"])
    sinks.write_station_csv(legacy.export_monthly_full(spark, root, as_of), f"{out}/monthly_full", ["year", "month"])


def publish_raw(spark: SparkSession, root: str, out: str) -> None:
    """Raw extracts per station and year, with a header line."""
    for name, fn in [("metar", raw.export_raw_metar), ("synop", raw.export_raw_synop), ("model", raw.export_raw_model)]:
        sinks.write_yearly_csv(fn(spark, root), f"{out}/raw_{name}", ["month", "day", "hour"], header=True)
    mosmix = raw.export_raw_mosmix(spark, root).withColumn("year", F.year("date"))
    sinks.write_yearly_csv(mosmix, f"{out}/raw_mosmix", ["date", "hour"], header=True)


def publish_catalog(spark: SparkSession, root: str, out: str) -> None:
    """Full and lite catalogue as gzip JSON lines; slim and lib as headerless gzip CSV."""
    sinks.write_catalog_json(catalog.export_catalog_full(spark, root), f"{out}/catalog_full")
    sinks.write_catalog_json(catalog.export_catalog_lite(spark, root), f"{out}/catalog_lite")
    for name, df in [("catalog_slim", catalog.export_catalog_slim(spark, root)),
                     ("catalog_lib", catalog.export_catalog_lib(spark, root))]:
        df.write.mode("overwrite").option("compression", "gzip").option("nullValue", "").csv(f"{out}/{name}")


def publish_inventory(spark: SparkSession, root: str, out: str, as_of=None) -> str:
    """The refreshed inventory: hourly and model ranges from the hourly tables, daily widened by the
    daily tables, then D, M and N replaced from the products (the product-based D wins)."""
    stored = inventory.refresh_inventory_daily(spark, root)
    hourly_modes = inventory.hourly_coverage(Tables(spark, root))
    refreshed = inventory.replace_modes(stored, hourly_modes)
    refreshed = inventory.replace_modes(refreshed, inventory.refresh_inventory_products(spark, root, as_of))
    return sinks.publish_snapshot(spark, refreshed, f"{out}/inventory")


def publish_stations_inventory(spark: SparkSession, root: str, out: str) -> str:
    """The legacy one-row-per-station coverage table."""
    return sinks.publish_snapshot(spark, inventory.refresh_inventory_wide(spark, root), f"{out}/stations_inventory")
