"""GHCN daily records: 269-character lines holding one station, month and element."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.functions.convert import oktas
from wxlake.sources.feeds.common import tenth_even

# Element -> (measure, conversion of the raw integer).
ELEMENTS = {
    "TMAX": ("tmax", lambda v: tenth_even(v / 10.0)),
    "TMIN": ("tmin", lambda v: tenth_even(v / 10.0)),
    "TAVG": ("tavg", lambda v: tenth_even(v / 10.0)),
    "PRCP": ("prcp", lambda v: tenth_even(v / 10.0)),
    "AWND": ("wspd", lambda v: tenth_even(v / 10.0 * 3.6)),
    "WSFG": ("wpgt", lambda v: tenth_even(v / 10.0 * 3.6)),
    "SNWD": ("snow", lambda v: v),
    "AWDR": ("wdir", lambda v: v),
    "TSUN": ("tsun", lambda v: v),
    "ACMC": ("cldc", lambda v: oktas(v)),
}


def ghcn_elements(lines: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """One row per record and valid day: (ghcn, date, element, value, flags).

    Day ``d`` holds a 5-character value at offset 21 + 8(d - 1) and three
    flag characters after it; blanks in flags become ``_``.  Missing
    (-9999), non-numeric values, impossible dates and days past the end of a
    cut-off line give no row.  Quality flags filter nothing.
    """
    arrival = ["path", "line_no", "landed_at"] if keep_arrival else []
    rec = lines.select(*arrival, F.col("line"),
                       F.substring("line", 1, 11).alias("ghcn"),
                       F.substring("line", 12, 4).alias("y"),
                       F.substring("line", 16, 2).alias("m"),
                       F.substring("line", 18, 4).alias("element"),
                       F.explode(F.sequence(F.lit(1), F.lit(31))).alias("d"))
    pos = F.lit(22) + (F.col("d") - 1) * 8
    raw = F.substring(F.col("line"), pos, F.lit(5))
    value = F.regexp_replace(raw, r"\s", "").try_cast("int")
    flags = F.translate(F.rpad(F.substring(F.col("line"), pos + 5, F.lit(3)), 3, " "), " ", "___")
    day = F.try_to_date(F.concat_ws("-", F.col("y"), F.col("m"), F.lpad(F.col("d").cast("string"), 2, "0")), "yyyy-MM-dd")
    out = rec.select(*arrival, "ghcn", day.alias("date"), "element", value.alias("value"), flags.alias("flags"),
                     (F.length("line") >= pos + 4).alias("fits"))
    out = out.filter(F.col("fits") & F.col("date").isNotNull() & F.col("value").isNotNull()
                     & (F.col("value") != -9999)).drop("fits")
    return out


def decode_ghcn_elements(lines: DataFrame) -> DataFrame:
    """Distinct long rows over all columns: repeated lines and re-landed files count once."""
    return ghcn_elements(lines).distinct()
