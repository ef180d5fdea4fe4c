"""Canadian hourly and daily CSV files with a header; the station comes with the landing path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.sources.feeds.common import arrival, iso_utc, tenth_even
from wxlake.sources.feeds.delimited import column, number, with_header


def station_from_path():
    """Landing paths are ``.../<station>/<file>``."""
    return F.regexp_extract(F.col("path"), r"([^/]+)/[^/]+$", 1)


def eccc_hourly_values(lines: DataFrame) -> DataFrame:
    """(station, time, temp, rhum, prcp, wdir, wspd, vsby, pres_station) with units converted;
    station pressure (kPa) is in hPa and still needs reduction to sea level."""
    rows = with_header(lines, ",", F.col("line_no") == 1)
    return rows.select(
        station_from_path().alias("station"), iso_utc(F.col("fields")[4]).alias("time"), arrival(),
        tenth_even(number(column("Temp (°C)"))).alias("temp"),
        number(column("Rel Hum (%)")).alias("rhum"),
        tenth_even(number(column("Precip. Amount (mm)"))).alias("prcp"),
        (number(column("Wind Dir (10s deg)")) * 10).alias("wdir"),
        tenth_even(number(column("Wind Spd (km/h)"))).alias("wspd"),
        (number(column("Visibility (km)")) * 1000).alias("vsby"),
        (number(column("Stn Press (kPa)")) * 10).alias("pres_station"),
    ).filter(F.col("time").isNotNull())


def eccc_daily_values(lines: DataFrame) -> DataFrame:
    """(station, date, tmax, tmin, tavg, prcp, snow, wpgt); years before 2000 are ignored."""
    rows = with_header(lines, ",", F.col("line_no") == 1)
    d = F.try_to_date(F.trim(F.col("fields")[4]), "yyyy-MM-dd")
    return rows.select(
        station_from_path().alias("station"), d.alias("date"), arrival(),
        tenth_even(number(column("Max Temp (°C)"))).alias("tmax"),
        tenth_even(number(column("Min Temp (°C)"))).alias("tmin"),
        tenth_even(number(column("Mean Temp (°C)"))).alias("tavg"),
        tenth_even(number(column("Total Precip (mm)"))).alias("prcp"),
        (number(column("Snow on Grnd (cm)")) * 10).alias("snow"),
        tenth_even(number(column("Spd of Max Gust (km/h)"))).alias("wpgt"),
    ).filter(F.col("date").isNotNull() & (F.year("date") >= 2000))
