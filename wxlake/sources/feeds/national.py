"""National hourly product files and daily solar files (';'-separated, padded header)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.functions.codes import condition_dwd
from wxlake.functions.convert import irradiance
from wxlake.sources.feeds.common import arrival, latest_values, tenth_even
from wxlake.sources.feeds.delimited import column, number, with_header

# Header name of each hourly parameter and the measure it feeds.
HOURLY_PARAMETERS = {"R1": "prcp", "TT_TU": "temp", "RF_TU": "rhum", "F": "wspd", "D": "wdir", "P": "pres",
                     "SD_SO": "tsun", "V_N": "cldc", "V_VV": "vsby", "WW": "coco"}


def national_id_from_name(path_col: str = "path"):
    """The five-digit national id that ends a product file name."""
    return F.regexp_extract(F.col(path_col), r"(\d{5})\.txt$", 1)


def _header_line():
    return ~F.trim(F.split(F.col("line"), ";")[0]).rlike(r"^\d+$")


def _hour():
    """MESS_DATUM (yyyyMMddHH, solar files add minutes after a colon) as a UTC hour; NULL if it is none."""
    t = F.split(column("MESS_DATUM"), ":")[0]
    return F.try_make_timestamp_ntz(*[F.substring(t, at, size).try_cast("int") for at, size in ((1, 4), (5, 2), (7, 2), (9, 2))],
                                    F.lit(0), F.lit(0))


def archive_values(records: DataFrame) -> DataFrame:
    """Records of historical archives to (national_id, time, arrival and all measures of hourly_national), in its units.

    The archive's name holds the national id.  Decimals are rounded half to even to 0.1, other values to integers.
    """
    def value(name):
        return number(column(name))

    rounded = {"temp": tenth_even(value("TT_TU")), "prcp": tenth_even(value("R1")), "wspd": tenth_even(value("F") * 3.6),
               "pres": tenth_even(value("P")), "srad": irradiance(value("FG_LBERG")), "coco": condition_dwd(value("WW"))}
    whole = {m: F.rint(value(name)) for name, m in HOURLY_PARAMETERS.items() if m not in rounded}
    return records.select(F.regexp_extract("path", r"stundenwerte_[^_/]+_(\d+)_", 1).alias("national_id"), _hour().alias("time"),
                          arrival(), *[c.alias(m) for m, c in (rounded | whole).items()]).where("time is not null")


def dwd_hourly_values(lines: DataFrame) -> DataFrame:
    """Every product file decoded to (national_id, time, parameter values), parameters by header name.

    Files of all parameters of a station are aligned afterwards by a single
    group-by on (station, time): a key in any file yields a row.
    """
    rows = with_header(lines, ";", _header_line())
    cols = [number(column(name)).alias(m) for name, m in HOURLY_PARAMETERS.items()]
    return rows.select(national_id_from_name().alias("national_id"), _hour().alias("time"), arrival(), *cols) \
        .filter(F.col("time").isNotNull())


def dwd_hourly_rows(values: DataFrame) -> DataFrame:
    """Align parameter files per station and hour and convert units (needs ``station``)."""
    g = latest_values(values, ["station", "time"], HOURLY_PARAMETERS.values())
    return g.select(
        "station", "time",
        tenth_even(F.col("temp")).alias("temp"), tenth_even(F.col("prcp")).alias("prcp"),
        tenth_even(F.col("wspd") * 3.6).alias("wspd"), F.col("wdir"), F.col("tsun"),
        tenth_even(F.col("pres")).alias("pres"), F.col("rhum"), F.col("cldc"), F.col("vsby"),
        condition_dwd(F.col("coco")).alias("coco"))


def dwd_solar_values(lines: DataFrame) -> DataFrame:
    """Daily solar files to (national_id, date, srad); FG_STRAHL is a daily sum in J/cm²."""
    rows = with_header(lines, ";", _header_line())
    d = F.try_to_date(column("MESS_DATUM"), "yyyyMMdd")
    fg = number(column("FG_STRAHL"))
    return rows.select(national_id_from_name().alias("national_id"), d.alias("date"), arrival(),
                       irradiance(fg / 24.0).alias("srad")).filter(F.col("date").isNotNull())
