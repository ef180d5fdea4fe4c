"""Point forecasts as KML: a list of time steps and one whitespace-separated vector per element."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.functions.codes import condition_mosmix
from wxlake.functions.convert import celsius, irradiance, oktas, relative_humidity
from wxlake.sources.feeds.common import iso_utc, tenth_even

# Forecasts issued longer ago than this are stale.
MAX_ISSUE_AGE_SECONDS = 25_200
ELEMENTS = ("PPPP", "TTT", "Td", "DD", "FF", "FX1", "ww", "SunD1", "Rad1h", "N", "VV")


# What is read of a document; namespaces are left out.
DOCUMENT = """
Document struct<
  ExtendedData: struct<ProductDefinition: struct<IssueTime: string, ForecastTimeSteps: struct<TimeStep: array<string>>>>,
  Placemark: array<struct<ExtendedData: struct<Forecast: array<struct<_elementName: string, value: string>>>>>>
"""


def forecast_values(docs: DataFrame, elements: tuple[str, ...], issued_after: Column | None = None) -> DataFrame:
    """One row per time step of each document's first placemark: the other columns of ``docs``, issued, time, elements.

    ``docs`` holds the text in ``doc``.  Elements are doubles, NULL where a value is missing.  Documents that do not
    parse and those issued before ``issued_after`` give no rows.
    """
    others = [c for c in docs.columns if c != "doc"]
    # Exploded, so that each document is parsed once: Spark would repeat the parsing in every filter it moves down.
    parsed = docs.select(*others, F.explode(F.array(F.from_xml("doc", DOCUMENT, {"ignoreNamespace": "true"}))).alias("parsed")).select(
        *others, F.col("parsed.Document").alias("kml"))
    product, forecasts = F.col("kml.ExtendedData.ProductDefinition"), F.get("kml.Placemark", F.lit(0))["ExtendedData"]["Forecast"]

    def vector(element):
        return F.split(F.trim(F.get(F.filter(forecasts, lambda x: x["_elementName"] == element), F.lit(0))["value"]), r"\s+")

    d = parsed.select(*others, iso_utc(product["IssueTime"]).alias("issued"), product["ForecastTimeSteps"]["TimeStep"].alias("steps"),
                      *[vector(e).alias(e) for e in elements])
    if issued_after is not None:
        d = d.withColumn("steps", F.when(F.col("issued") >= issued_after, F.col("steps")))
    d = d.select(*others, "issued", F.posexplode("steps").alias("k", "step"), *elements)

    def at(e):
        v = F.try_element_at(F.col(e), (F.col("k") + 1).cast("int"))
        return F.when(v.rlike(r"^-?\d+(\.\d+)?$"), v.cast("double"))

    return d.select(*others, "issued", iso_utc(F.col("step")).alias("time"), *[at(e).alias(e) for e in elements]).where("time is not null")


def mosmix_steps(docs: DataFrame, issued_after: Column | None = None) -> DataFrame:
    """One row per station and time step in the measures of the model table; ``docs`` has (station, doc)."""
    d, at = forecast_values(docs, ELEMENTS, issued_after), F.col
    temp = celsius(at("TTT"))
    dwpt = celsius(at("Td"))
    return d.select(
        "station", "time",
        tenth_even(temp).alias("temp"),
        F.round(relative_humidity(temp, dwpt), 0).alias("rhum"),
        F.lit(None).cast("double").alias("prcp"),
        tenth_even(at("PPPP") / 100.0).alias("pres"),
        F.floor(at("DD")).alias("wdir"),
        tenth_even(at("FF") * 3.6).alias("wspd"),
        tenth_even(at("FX1") * 3.6).alias("wpgt"),
        condition_mosmix(at("ww")).alias("coco"),
        (at("SunD1") / 60.0).alias("tsun"),
        irradiance(at("Rad1h") / 10.0).alias("srad"),
        oktas(at("N")).alias("cldc"),
        at("VV").alias("vsby"),
        "issued",
    )
