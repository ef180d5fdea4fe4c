"""Current-observation CSV files: two lines of preamble, German header names, decimal commas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.functions.codes import condition_poi
from wxlake.functions.convert import oktas
from wxlake.sources.feeds.common import arrival, tenth_even
from wxlake.sources.feeds.delimited import column, number, with_header

# Column header names of the current-observation files.
POI_COLUMNS = {
    "temp": "Temperatur (2m)", "rhum": "Relative Feuchte", "prcp": "Niederschlag (letzte Stunde)",
    "snow": "Schneehoehe", "wspd": "Windgeschwindigkeit", "wpgt": "Windboen (letzte Stunde)",
    "wdir": "Windrichtung", "pres": "Druck (auf Meereshoehe)", "tsun": "Sonnenscheindauer (letzte Stunde)",
    "srad": "Globalstrahlung (letzte Stunde)", "cldc": "Wolkenbedeckung", "vsby": "Sichtweite",
    "coco": "aktuelles Wetter",
}


def poi_rows(lines: DataFrame) -> DataFrame:
    """Decode ``<id>-BEOB.csv`` files; the third line is the header, columns are found by name."""
    rows = with_header(lines, ";", F.col("line_no") == 3)

    def val(m):
        return number(column(POI_COLUMNS[m]), decimal_comma=True)

    dm = F.regexp_extract(F.trim(F.col("fields")[0]), r"^(\d{2})\.(\d{2})\.(\d{2})$", 0)
    yy = F.substring(dm, 7, 2).try_cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    hm = F.trim(F.col("fields")[1])
    ts = F.try_make_timestamp_ntz(year, F.substring(dm, 4, 2).try_cast("int"), F.substring(dm, 1, 2).try_cast("int"),
                                  F.substring(hm, 1, 2).try_cast("int"), F.substring(hm, 4, 2).try_cast("int"), F.lit(0))
    station = F.regexp_extract(F.col("path"), r"([^/]+)-BEOB\.csv$", 1)
    return rows.select(
        station.alias("station"), ts.alias("time"), arrival(),
        tenth_even(val("temp")).alias("temp"), val("rhum").alias("rhum"), tenth_even(val("prcp")).alias("prcp"),
        (val("snow") * 10).alias("snow"), tenth_even(val("wspd")).alias("wspd"), tenth_even(val("wpgt")).alias("wpgt"),
        val("wdir").alias("wdir"), tenth_even(val("pres")).alias("pres"), val("tsun").alias("tsun"),
        val("srad").alias("srad"), oktas(val("cldc")).alias("cldc"), (val("vsby") * 1000).alias("vsby"),
        condition_poi(val("coco")).alias("coco"),
    ).filter(F.col("time").isNotNull() & (F.col("station") != ""))
