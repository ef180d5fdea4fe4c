"""Ingest jobs for provider files delivered whole (CSV, matrices, JSON, KML) rather than as feed lines.

Each takes the landed lines (feed, path, line_no, landed_at, line) or
documents, decodes them, validates and upserts into ``stored`` (an empty
table when not given) and returns the table afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.convert import sea_level_pressure
from wxlake.model import SCHEMAS, TABLES
from wxlake.operators.fusion import latest_per_key, upsert
from wxlake.operators.quality import conform
from wxlake.plans.common import as_datetime, ts_lit
from wxlake.plans.ingest import merge_into
from wxlake.session import join_dimension
from wxlake.sources.feeds.climat import climat_monthly_values, climat_normals_values
from wxlake.sources.feeds.common import latest_values, resolve_station, tenth_even
from wxlake.sources.feeds.eccc import eccc_daily_values, eccc_hourly_values
from wxlake.sources.feeds.mosmix import MAX_ISSUE_AGE_SECONDS, mosmix_steps
from wxlake.sources.feeds.national import dwd_hourly_rows, dwd_hourly_values, dwd_solar_values
from wxlake.sources.feeds.nws import nws_rows
from wxlake.sources.feeds.poi import poi_rows
from wxlake.sources.feeds.zamg import zamg_rows


def _stored(spark: SparkSession, table: str, stored: DataFrame | None) -> DataFrame:
    return stored if stored is not None else spark.createDataFrame([], SCHEMAS[table])


def ingest_national_hourly(spark: SparkSession, lines: DataFrame, stations: DataFrame,
                           stored: DataFrame | None = None) -> DataFrame:
    """National hourly product files (one per parameter) into hourly_national."""
    values = resolve_station(dwd_hourly_values(lines), stations, "national_id", "national_id", country="DE")
    return merge_into(_stored(spark, "hourly_national", stored), "hourly_national", dwd_hourly_rows(values))


def patch_daily_solar(spark: SparkSession, lines: DataFrame, stations: DataFrame, stored: DataFrame) -> DataFrame:
    """daily_national with srad patched from daily solar files; every other column stays as stored."""
    v = resolve_station(dwd_solar_values(lines), stations, "national_id", "national_id", country="DE")
    v = latest_values(v, ["station", "date"], ["srad"])
    spec = TABLES["daily_national"]
    clean = conform(v, spec).filter(F.col("srad").isNotNull())
    return upsert(stored, clean, list(spec.keys), list(spec.measures), columns=["srad"])


def ingest_poi(spark: SparkSession, lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Current-observation CSV files into hourly_synop."""
    rows = latest_values(poi_rows(lines), ["station", "time"], TABLES["hourly_synop"].measures)
    return merge_into(_stored(spark, "hourly_synop", stored), "hourly_synop", rows)


def ingest_climat_monthly(spark: SparkSession, lines: DataFrame, stations: DataFrame,
                          stored: DataFrame | None = None) -> DataFrame:
    """CLIMAT monthly matrices into monthly_global (WMO id to the lowest station id)."""
    v = resolve_station(climat_monthly_values(lines), stations, "wmo", "wmo").drop("wmo")
    return merge_into(_stored(spark, "monthly_global", stored), "monthly_global", v)


def ingest_climat_normals(spark: SparkSession, lines: DataFrame, stations: DataFrame,
                          stored: DataFrame | None = None, start: int = 1961, end: int = 1990) -> DataFrame:
    """Official normals matrices into normals_global for the period ``start``-``end``."""
    v = resolve_station(climat_normals_values(lines), stations, "wmo", "wmo").drop("wmo")
    v = v.withColumn("start", F.lit(start)).withColumn("end", F.lit(end))
    return merge_into(_stored(spark, "normals_global", stored), "normals_global", v)


def ingest_eccc_hourly(spark: SparkSession, lines: DataFrame, stations: DataFrame,
                       stored: DataFrame | None = None) -> DataFrame:
    """Canadian hourly CSV into hourly_national; station pressure is reduced to sea level."""
    v = eccc_hourly_values(lines)
    alt = stations.select(F.col("id").alias("station"), "altitude")
    v = join_dimension(v, alt, "station", "left")
    v = v.withColumn("pres", tenth_even(sea_level_pressure("pres_station", "temp", "altitude")))
    v = latest_values(v, ["station", "time"], ["temp", "rhum", "prcp", "wdir", "wspd", "vsby", "pres"])
    return merge_into(_stored(spark, "hourly_national", stored), "hourly_national", v)


def ingest_eccc_daily(spark: SparkSession, lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Canadian daily CSV into daily_national."""
    v = latest_values(eccc_daily_values(lines), ["station", "date"], ["tmax", "tmin", "tavg", "prcp", "snow", "wpgt"])
    return merge_into(_stored(spark, "daily_national", stored), "daily_national", v)


def ingest_nws(spark: SparkSession, lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Latest-observation documents into hourly_national."""
    v = latest_values(nws_rows(lines), ["station", "time"], ["temp", "rhum", "wdir", "wspd", "pres"])
    return merge_into(_stored(spark, "hourly_national", stored), "hourly_national", v)


def ingest_zamg(spark: SparkSession, lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The Austrian all-stations CSV into hourly_synop.

    When clocks go back two hours share a local time, which stands for the first of them: of the latest file,
    the first line is kept whole.
    """
    v = latest_per_key(zamg_rows(lines), ["station", "time"], [F.col("arrival.landed_at").desc(), F.col("arrival.path").desc(),
                                                               F.col("arrival.line_no")]).drop("arrival")
    return merge_into(_stored(spark, "hourly_synop", stored), "hourly_synop", v)


def ingest_mosmix(spark: SparkSession, docs: DataFrame, as_of=None, stored: DataFrame | None = None) -> DataFrame:
    """KML point forecasts (station, doc) into hourly_model; issues older than seven hours are dropped,
    and per station and time the latest issue wins."""
    oldest = as_datetime(as_of) - dt.timedelta(seconds=MAX_ISSUE_AGE_SECONDS)
    steps = mosmix_steps(docs, ts_lit(oldest))
    measures = [c for c in TABLES["hourly_model"].measures if c in steps.columns]
    latest = steps.groupBy("station", "time").agg(*[F.max_by(m, "issued").alias(m) for m in measures])
    return merge_into(_stored(spark, "hourly_model", stored), "hourly_model", latest)
