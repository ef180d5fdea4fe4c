"""METAR cycle files: one airport report per line, parsed with one pattern per field group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.functions.codes import condition_metar
from wxlake.functions.convert import relative_humidity
from wxlake.sources.feeds.common import tenth_even

KNOT_KMH = 1.852
INHG_HPA = 33.8639

# A whole report: station, ddhhmmZ, optional wind, visibility, weather groups,
# cloud groups, temperature/dew point and pressure; every token must be known.
REPORT = (r"^(?:(?:METAR|SPECI)\s+)?([A-Z][A-Z0-9]{3})\s+(\d{2})(\d{2})(\d{2})Z"
          r"(?:\s+(\d{3}|VRB)(\d{2,3})(?:G\d{2,3})?KT)?"
          r"(?:\s+(\d{4}))?"
          r"((?:\s+[+-]?(?:VC)?[A-Z]{2,8})*?)"
          r"((?:\s+(?:(?:FEW|SCT|BKN|OVC|VV)\d{3}(?:CB|TCU)?|NSC|SKC|CLR|NCD|CAVOK))*)"
          r"(?:\s+(M?\d{2})/(M?\d{2})?)?"
          r"(?:\s+(?:Q(\d{3,4})|A(\d{4})))?\s*$")


GROUPS = 13
SEPARATOR = "\t"  # Tabs of the line itself become blanks first.


def _g(i: int) -> Column:
    return F.col("groups")[i - 1]


def _signed(t: Column) -> Column:
    return F.when(t != "", F.regexp_replace(t, "^M", "-").try_cast("double"))


def report_time(day: Column, hour: Column, minute: Column, landed_at: Column) -> Column:
    """The report's day in the latest month where that day exists and is not after the landing date."""
    landed = F.to_date(landed_at)
    first = F.trunc(landed, "month")
    options = []
    for back in range(4):
        m = F.add_months(first, -back)
        ts = F.try_make_timestamp_ntz(F.year(m), F.month(m), day, hour, minute, F.lit(0))
        options.append(F.when(F.to_date(ts) <= landed, ts))
    return F.coalesce(*options)


def metar_reports(lines: DataFrame) -> DataFrame:
    """Parse report lines to (icao, time, measures); other lines and unparseable reports are dropped."""
    report = F.trim(F.translate("line", SEPARATOR, " "))
    # The pattern runs once a line and leaves its groups side by side; a line it does not fit stays in one piece.
    groups = F.split(F.regexp_replace(report, REPORT, SEPARATOR.join(f"${i}" for i in range(1, GROUPS + 1))), SEPARATOR)
    r = lines.filter(F.col("line").rlike("^[A-Za-z]{2}")).select("path", "landed_at", "line_no", F.explode(F.array(groups)).alias("groups"))
    r = r.filter(F.size("groups") == GROUPS)
    wdir_txt, wspd_txt = _g(5), _g(6)
    temp, dwpt = _signed(_g(10)), _signed(_g(11))
    wx = F.trim(_g(8))
    first_wx = F.when(wx != "", F.split(wx, r"\s+")[0])
    wdir = F.when(wdir_txt.rlike(r"^\d{3}$"), wdir_txt.cast("int"))
    wspd = wspd_txt.try_cast("double") * KNOT_KMH
    pres = F.coalesce(F.when(_g(12) != "", _g(12).try_cast("double")),
                      F.when(_g(13) != "", _g(13).try_cast("double") / 100.0 * INHG_HPA))
    return r.select(
        "path", "line_no", "landed_at",
        _g(1).alias("icao"),
        report_time(_g(2).cast("int"), _g(3).cast("int"), _g(4).cast("int"), F.col("landed_at")).alias("time"),
        temp.alias("temp"),
        F.when(wdir != 0, wdir).alias("wdir"),
        F.when(wspd != 0, tenth_even(wspd)).alias("wspd"),
        tenth_even(pres).alias("pres"),
        F.round(relative_humidity(temp, dwpt), 0).alias("rhum"),
        F.when(_g(7) != "", _g(7).cast("int")).alias("vsby"),
        condition_metar(first_wx).alias("coco"),
    ).filter(F.col("time").isNotNull())
