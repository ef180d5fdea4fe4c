"""Latest-observation JSON documents of airports; the station comes with the landing path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.sources.feeds.common import arrival, iso_utc, tenth_even

DOCUMENT_SCHEMA = """
struct<properties: struct<timestamp: string,
  temperature: struct<value: double>, relativeHumidity: struct<value: double>,
  windDirection: struct<value: double>, windSpeed: struct<value: double>,
  seaLevelPressure: struct<value: double>>>
"""


def nws_rows(lines: DataFrame) -> DataFrame:
    """One row per parsable document: (station, time, temp, rhum, wdir, wspd, pres)."""
    doc = F.from_json(F.col("line"), DOCUMENT_SCHEMA, {"mode": "PERMISSIVE"})
    d = lines.select(F.regexp_extract(F.col("path"), r"([^/]+)/[^/]+$", 1).alias("station"),
                     arrival(), doc["properties"].alias("p")).filter(F.col("p").isNotNull())
    p = F.col("p")
    pa = p["seaLevelPressure"]["value"]
    return d.select(
        "station", "arrival", iso_utc(p["timestamp"]).alias("time"),
        tenth_even(p["temperature"]["value"]).alias("temp"),
        F.round(p["relativeHumidity"]["value"], 0).alias("rhum"),
        F.round(p["windDirection"]["value"], 0).alias("wdir"),
        tenth_even(p["windSpeed"]["value"]).alias("wspd"),
        tenth_even(F.when(pa != 0, pa / 100.0)).alias("pres"),
    ).filter(F.col("time").isNotNull())
