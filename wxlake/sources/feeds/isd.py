"""ISD-Lite hourly lines: fixed-width text in files named ``<usaf>-<wban>-<year>.gz``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.functions.codes import sky_cover
from wxlake.functions.convert import relative_humidity
from wxlake.sources.feeds.common import num, tenth_even


def _field(i: int):
    """The i-th 6-character measure field, counted from offset 13."""
    return num(F.substring("line", 14 + 6 * i, 6))


def isd_lines(lines: DataFrame) -> DataFrame:
    """Decode lines to (usaf, wban, time, measures); lines with a bad time are dropped."""
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    parts = F.regexp_extract(name, r"^([^-]+)-([^-]+)-(\d{4})", 0)
    t = F.try_make_timestamp_ntz(
        F.substring("line", 1, 4).try_cast("int"), F.substring("line", 6, 2).try_cast("int"),
        F.substring("line", 9, 2).try_cast("int"), F.substring("line", 12, 2).try_cast("int"),
        F.lit(0), F.lit(0))
    temp = _field(0) / 10.0
    dwpt = _field(1) / 10.0
    out = lines.select(
        "path", "line_no", "landed_at",
        F.regexp_extract(name, r"^([^-]+)-", 1).alias("usaf"),
        F.regexp_extract(name, r"^[^-]+-([^-]+)-", 1).alias("wban"),
        t.alias("time"),
        tenth_even(temp).alias("temp"),
        tenth_even(_field(2) / 10.0).alias("pres"),
        _field(3).alias("wdir"),
        tenth_even(_field(4) / 10.0 * 3.6).alias("wspd"),
        sky_cover(_field(5)).alias("cldc"),
        tenth_even(_field(6) / 10.0).alias("prcp"),
        F.round(relative_humidity(temp, dwpt), 0).alias("rhum"),
        parts.alias("_name"))
    return out.filter(F.col("time").isNotNull() & (F.col("_name") != "")).drop("_name")
