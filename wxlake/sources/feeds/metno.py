"""Point-forecast JSON documents: one document per landed line, station id in the path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.functions.codes import condition_metno
from wxlake.functions.convert import oktas
from wxlake.sources.feeds.common import iso_utc, tenth_even

DOCUMENT_SCHEMA = """
struct<properties: struct<timeseries: array<struct<
  time: string,
  data: struct<
    instant: struct<details: struct<
      air_temperature: double, cloud_area_fraction: double, relative_humidity: double,
      wind_speed: double, wind_speed_of_gust: double, wind_from_direction: double,
      air_pressure_at_sea_level: double>>,
    next_1_hours: struct<summary: struct<symbol_code: string>, details: struct<precipitation_amount: double>>
  >>>>>
"""


def metno_steps(lines: DataFrame) -> DataFrame:
    """One row per forecast step: (station, time, measures), next-hour values moved to period end.

    The next-hour precipitation and symbol of a step belong to the hour
    after it, so each step takes them from the step before it in the same
    document (the first step gets NULL).  This is array arithmetic inside
    the document: no window, no shuffle.
    """
    doc = F.from_json(F.col("line"), DOCUMENT_SCHEMA, {"mode": "PERMISSIVE"})
    d = lines.select("path", "line_no", "landed_at",
                     F.split(F.col("path"), "/")[1].alias("station"),
                     doc["properties"]["timeseries"].alias("ts")).filter(F.col("ts").isNotNull())
    shifted = F.transform("ts", lambda x, i: F.struct(
        x["time"].alias("time"),
        x["data"]["instant"]["details"].alias("now"),
        F.when(i > 0, F.col("ts")[i - 1]["data"]["next_1_hours"]).alias("prev_next")))
    steps = d.select("path", "line_no", "landed_at", "station", F.explode(shifted).alias("s"))
    now = F.col("s.now")
    return steps.select(
        "path", "line_no", "landed_at", "station",
        iso_utc(F.col("s.time")).alias("time"),
        tenth_even(now["air_temperature"]).alias("temp"),
        now["relative_humidity"].alias("rhum"),
        tenth_even(now["air_pressure_at_sea_level"]).alias("pres"),
        oktas(now["cloud_area_fraction"]).alias("cldc"),
        tenth_even(now["wind_speed"] * 3.6).alias("wspd"),
        tenth_even(now["wind_speed_of_gust"] * 3.6).alias("wpgt"),
        now["wind_from_direction"].alias("wdir"),
        tenth_even(F.col("s.prev_next")["details"]["precipitation_amount"]).alias("prcp"),
        condition_metno(F.col("s.prev_next")["summary"]["symbol_code"]).alias("coco"),
    ).filter(F.col("time").isNotNull())
