"""Raw extracts: one stored report per station and UTC hour, the earliest, taken whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.timefn import hour_start
from wxlake.sources.tables import Tables


def earliest_per_hour(df: DataFrame, columns: list[str]) -> DataFrame:
    """The earliest report of each station and UTC hour, all columns from that one row.

    ``min_by(c, time)`` without a NULL guard takes every column from the row
    with the smallest time (times are unique per station), so the report
    stays whole; it plans as a hash aggregate with map-side combining.
    """
    g = df.withColumn("hour_ts", hour_start("time")).groupBy("station", "hour_ts").agg(
        F.min("time").alias("time"), *[F.min_by(c, F.col("time")).alias(c) for c in columns])
    return g.drop("hour_ts")


def _calendar(df: DataFrame) -> list:
    return [F.col("station"), F.year("time").alias("year"), F.month("time").alias("month"),
            F.dayofmonth("time").alias("day"), F.hour("time").alias("hour")]


def _with_identifier(tables: Tables, df: DataFrame, column: str) -> DataFrame:
    ids = tables["stations"].filter(F.col(column).isNotNull()).select(F.col("id").alias("station"))
    return df.join(ids, "station", "left_semi")


def export_raw_metar(spark: SparkSession, root: str) -> DataFrame:
    """Airport reports of stations with an ICAO code, one per station and UTC hour."""
    tables = Tables(spark, root)
    cols = ["temp", "rhum", "wdir", "wspd", "pres", "cldc", "coco"]
    df = _with_identifier(tables, tables["hourly_metar"], "icao")
    one = earliest_per_hour(df, cols)
    return one.select(*_calendar(one), *cols)


def export_raw_synop(spark: SparkSession, root: str) -> DataFrame:
    """Synoptic reports, one per station and UTC hour, snow depth in whole centimetres."""
    tables = Tables(spark, root)
    cols = ["temp", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun", "cldc", "coco"]
    one = earliest_per_hour(tables["hourly_synop"], cols)
    out = [c if c != "snow" else F.round(F.col("snow") / F.lit(10.0), 0).cast("int").alias("snwd") for c in cols]
    return one.select(*_calendar(one), *out)


def export_raw_model(spark: SparkSession, root: str) -> DataFrame:
    """Model forecasts, one row per station and UTC hour, future hours included."""
    tables = Tables(spark, root)
    cols = ["temp", "rhum", "prcp", "wdir", "wspd", "wpgt", "pres", "tsun", "cldc", "coco"]
    one = earliest_per_hour(tables["hourly_model"], cols)
    return one.select(*_calendar(one), *cols)


def export_raw_mosmix(spark: SparkSession, root: str) -> DataFrame:
    """Model forecasts of stations with a MOSMIX identifier, keyed by UTC date and hour."""
    tables = Tables(spark, root)
    cols = ["temp", "rhum", "prcp", "wdir", "wspd", "wpgt", "pres", "tsun", "coco"]
    df = _with_identifier(tables, tables["hourly_model"], "mosmix")
    one = earliest_per_hour(df, cols)
    return one.select("station", F.to_date("time").alias("date"), F.hour("time").alias("hour"), *cols)
