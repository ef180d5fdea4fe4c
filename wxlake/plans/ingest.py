"""Ingest jobs: landed feed lines decoded, validated and upserted into the stored tables.

Every job returns the whole stored table after the upsert: per key and
column a new non-NULL value replaces the stored one, NULL never overwrites,
new keys are added.  ``wxlake.sources.store`` keeps the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.convert import sea_level_pressure
from wxlake.model import TABLES
from wxlake.operators.fusion import upsert
from wxlake.operators.quality import conform, drop_empty
from wxlake.sources.feeds.common import LATEST_FILE, LATEST_LINE, latest_arrival, latest_values, lines_of, resolve_station, tenth_even
from wxlake.sources.feeds.dwd import dwd_daily_lines
from wxlake.sources.feeds.ghcn import ELEMENTS, decode_ghcn_elements as ghcn_distinct, ghcn_elements
from wxlake.sources.feeds.isd import isd_lines
from wxlake.sources.feeds.metar import metar_reports
from wxlake.sources.feeds.metno import metno_steps
from wxlake.sources.archives import archive_members, member_records
from wxlake.sources.feeds.national import archive_values
from wxlake.sources.feeds.stationdocs import station_documents
from wxlake.session import join_dimension, work_dir
from wxlake.sources.store import Load, StoredTables
from wxlake.sources.tables import Tables


def clean_rows(table: str, decoded: DataFrame) -> DataFrame:
    """Decoded rows in the layout of a stored table: implausible values NULL, rows without any value dropped."""
    return drop_empty(conform(decoded, TABLES[table]), TABLES[table].measures)


def merge_into(stored: DataFrame, table: str, decoded: DataFrame) -> DataFrame:
    """Validate decoded rows (one per key), drop empty ones and upsert them into ``stored``."""
    spec = TABLES[table]
    return upsert(stored, clean_rows(table, decoded), list(spec.keys), list(spec.measures))


def decode_ghcn_elements(spark: SparkSession, root: str) -> DataFrame:
    """GHCN daily records as long rows (ghcn, date, element, raw value, flags)."""
    return ghcn_distinct(lines_of(Tables(spark, root)["feed_lines"], "ghcn"))


def ghcn_candidates(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Decoded element values of known stations, with their arrival, before de-duplication."""
    el = ghcn_elements(lines, keep_arrival=True).filter(F.col("element").isin(*ELEMENTS))
    return resolve_station(el, stations, "ghcn", "ghcn").drop("ghcn", "flags")


def ghcn_pivot(latest: DataFrame) -> DataFrame:
    """Latest element values to one row per station and date."""
    v = F.col("value").cast("double")
    return latest.groupBy("station", "date").agg(*[
        F.max(F.when(F.col("element") == e, conv(v))).alias(m) for e, (m, conv) in ELEMENTS.items()])


def ghcn_daily_rows(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """GHCN lines to one daily_ghcn row per station and date (latest arrival per element)."""
    return ghcn_pivot(latest_arrival(ghcn_candidates(lines, stations), ["station", "date", "element"]))


def ingest_ghcn_daily(spark: SparkSession, root: str) -> DataFrame:
    """daily_ghcn after upserting the landed GHCN records."""
    t = Tables(spark, root)
    rows = ghcn_daily_rows(lines_of(t["feed_lines"], "ghcn"), t["stations"])
    return merge_into(t["daily_ghcn"], "daily_ghcn", rows)


def isd_candidates(lines: DataFrame, stations: DataFrame) -> DataFrame:
    dec = isd_lines(lines)
    dim = stations.filter(F.col("usaf").isNotNull() & F.col("wban").isNotNull()) \
        .groupBy("usaf", "wban").agg(F.min("id").alias("station"))
    return join_dimension(dec, dim, ["usaf", "wban"]).drop("usaf", "wban")


def isd_rows(lines: DataFrame, stations: DataFrame) -> DataFrame:
    return latest_arrival(isd_candidates(lines, stations), ["station", "time"])


def ingest_isd_hourly(spark: SparkSession, root: str) -> DataFrame:
    """hourly_isd after upserting the landed ISD-Lite lines."""
    t = Tables(spark, root)
    return merge_into(t["hourly_isd"], "hourly_isd", isd_rows(lines_of(t["feed_lines"], "isd"), t["stations"]))


def metar_candidates(lines: DataFrame, stations: DataFrame) -> DataFrame:
    return resolve_station(metar_reports(lines), stations, "icao", "icao").drop("icao")


def metar_rows(lines: DataFrame, stations: DataFrame) -> DataFrame:
    return latest_arrival(metar_candidates(lines, stations), ["station", "time"])


def ingest_metar_cycle(spark: SparkSession, root: str) -> DataFrame:
    """hourly_metar after upserting the landed airport reports of known stations."""
    t = Tables(spark, root)
    return merge_into(t["hourly_metar"], "hourly_metar", metar_rows(lines_of(t["feed_lines"], "metar"), t["stations"]))


def dwd_daily_candidates(lines: DataFrame, stations: DataFrame) -> DataFrame:
    dec = resolve_station(dwd_daily_lines(lines), stations, "national_id", "national_id", country="DE",
                          extra=("altitude",))
    dec = dec.withColumn("pres", tenth_even(sea_level_pressure("pres_station", "tavg", "altitude")))
    return dec.drop("national_id", "pres_station", "altitude")


def dwd_daily_rows(lines: DataFrame, stations: DataFrame) -> DataFrame:
    return latest_arrival(dwd_daily_candidates(lines, stations), ["station", "date"])


def ingest_dwd_daily(spark: SparkSession, root: str) -> DataFrame:
    """daily_national after upserting the landed national daily climate files."""
    t = Tables(spark, root)
    return merge_into(t["daily_national"], "daily_national",
                      dwd_daily_rows(lines_of(t["feed_lines"], "dwd_daily"), t["stations"]))


def metno_candidates(lines: DataFrame, stations: DataFrame) -> DataFrame:
    steps = metno_steps(lines)
    known = stations.select(F.col("id").alias("station"), F.col("mosmix").isNotNull().alias("has_mosmix"))
    steps = join_dimension(steps, known, "station")
    only_prcp = F.col("has_mosmix")
    for m in ("temp", "rhum", "pres", "cldc", "wspd", "wpgt", "wdir", "coco"):
        steps = steps.withColumn(m, F.when(~only_prcp, F.col(m)))
    return steps.withColumn("rhum", F.round("rhum", 0)).withColumn("wdir", F.round("wdir", 0)).drop("has_mosmix")


def metno_rows(lines: DataFrame, stations: DataFrame) -> DataFrame:
    return latest_arrival(metno_candidates(lines, stations), ["station", "time"], LATEST_FILE)


def ingest_metno_forecast(spark: SparkSession, root: str) -> DataFrame:
    """hourly_model after upserting the landed point forecasts."""
    t = Tables(spark, root)
    return merge_into(t["hourly_model"], "hourly_model", metno_rows(lines_of(t["feed_lines"], "metno"), t["stations"]))


STATION_COLUMNS = ["id", "country", "region", "name", "name_alt", "national_id", "wmo", "icao", "iata", "ghcn",
                   "wban", "usaf", "mosmix", "latitude", "longitude", "altitude", "tz"]


def station_table(lines: DataFrame) -> DataFrame:
    """One station row per id from the landed documents (latest landed, then greatest path)."""
    docs = station_documents(lines)
    from wxlake.operators.fusion import latest_per_key

    return latest_per_key(docs, ["id"], [F.col("landed_at").desc(), F.col("path").desc(),
                                         F.col("line_no").desc()]).select(*STATION_COLUMNS)


def import_station_catalog(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The station table rebuilt from the landed station documents and put in the place of the one in ``store``.

    The new table is written whole before readers are pointed to it; if that fails, the old one stays.
    """
    tables = StoredTables(spark, store or work_dir(spark, "station-store"), root)
    load = Load(tables)
    load.replace("stations", station_table(lines_of(tables.base["feed_lines"], "station")))
    load.publish()
    return tables["stations"]


# Feed -> (stored table, function of its lines and the stations that gives one row per key).
FEED_ROWS = {
    "ghcn": ("daily_ghcn", ghcn_daily_rows),
    "dwd_daily": ("daily_national", dwd_daily_rows),
    "isd": ("hourly_isd", isd_rows),
    "metar": ("hourly_metar", metar_rows),
    "metno": ("hourly_model", metno_rows),
}


def backfill_rows(archives: DataFrame, stations: DataFrame) -> DataFrame:
    """National hourly history from its archives (path, landed_at, content) to one hourly_national row per station and hour.

    Values are validated before the latest one is chosen, so an implausible correction leaves the earlier value.
    """
    values = archive_values(member_records(archive_members(archives)))
    known = resolve_station(values, stations, "national_id", "national_id", country="DE")
    measures = TABLES["hourly_national"].measures
    return latest_values(conform(known, TABLES["hourly_national"], keep=("arrival",)), ["station", "time"], measures)


def backfill_national_archives(spark: SparkSession, root: str) -> DataFrame:
    """hourly_national after upserting the landed archives of national hourly history."""
    t = Tables(spark, root)
    return merge_into(t["hourly_national"], "hourly_national", backfill_rows(t["feed_archives"], t["stations"]))


# Feed -> (stored table, decoder to arrival-stamped candidates, de-duplication key, finisher, order of arrival).
FEED_JOBS = {
    "ghcn": ("daily_ghcn", ghcn_candidates, ["station", "date", "element"], ghcn_pivot, LATEST_LINE),
    "isd": ("hourly_isd", isd_candidates, ["station", "time"], None, LATEST_LINE),
    "dwd_daily": ("daily_national", dwd_daily_candidates, ["station", "date"], None, LATEST_LINE),
    "metno": ("hourly_model", metno_candidates, ["station", "time"], None, LATEST_FILE),
}
