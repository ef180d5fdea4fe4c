"""The Austrian all-stations hourly CSV: Vienna local time, decimal commas, columns by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.functions.timefn import to_utc
from wxlake.sources.feeds.common import arrival, tenth_even
from wxlake.sources.feeds.delimited import column, number, with_header

LOCAL_ZONE = "Europe/Vienna"
# Column header names and the measure each feeds.
ZAMG_COLUMNS = {"temp": "T °C", "rhum": "RF %", "wdir": "WR °", "wspd": "WG km/h", "wpgt": "WSG km/h",
                "prcp": "N l/m²", "pres": "LDred hPa", "sun_pct": "SO %"}


def zamg_rows(lines: DataFrame) -> DataFrame:
    """(station, time in UTC, measures); sunshine percent of the hour becomes minutes."""
    rows = with_header(lines, ";", F.trim(F.split(F.col("line"), ";")[0]) == "Station")

    def val(m):
        return number(column(ZAMG_COLUMNS[m]), decimal_comma=True)

    d = F.trim(F.col("fields")[3])
    hm = F.trim(F.col("fields")[4])
    local = F.try_make_timestamp_ntz(F.substring(d, 7, 4).try_cast("int"), F.substring(d, 4, 2).try_cast("int"),
                                     F.substring(d, 1, 2).try_cast("int"), F.substring(hm, 1, 2).try_cast("int"),
                                     F.substring(hm, 4, 2).try_cast("int"), F.lit(0))
    return rows.select(
        arrival(), F.trim(F.col("fields")[0]).alias("station"), to_utc(local, F.lit(LOCAL_ZONE)).alias("time"),
        tenth_even(val("temp")).alias("temp"), val("rhum").alias("rhum"), val("wdir").alias("wdir"),
        tenth_even(val("wspd")).alias("wspd"), tenth_even(val("wpgt")).alias("wpgt"),
        tenth_even(val("prcp")).alias("prcp"), tenth_even(val("pres")).alias("pres"),
        F.round(F.lit(60.0) * val("sun_pct") / 100.0, 0).alias("tsun"),
    ).filter(F.col("time").isNotNull() & (F.col("station") != ""))
