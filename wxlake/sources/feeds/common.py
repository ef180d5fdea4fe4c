"""Helpers shared by the feed decoders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.operators.fusion import latest_per_key
from wxlake.session import join_dimension


def lines_of(feed_lines: DataFrame, feed: str) -> DataFrame:
    return feed_lines.filter(F.col("feed") == feed)


def resolve_station(df: DataFrame, stations: DataFrame, id_col: str, station_col: str,
                    country: str | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Map a provider identifier to the station id (the lowest id when several share it).

    Rows with an unknown identifier are dropped.  ``extra`` station columns
    (for example altitude) come along from the chosen station.
    """
    s = stations.filter(F.col(station_col).isNotNull())
    if country:
        s = s.filter(F.col("country") == country)
    dim = s.groupBy(F.col(station_col).alias(id_col)).agg(
        F.min("id").alias("station"), *[F.min_by(c, F.col("id")).alias(c) for c in extra])
    return join_dimension(df, dim, id_col)


# Which of several lines for one key counts: the one that landed last, of those the one furthest down its file.
LATEST_LINE = ("landed_at", "line_no", "path")
# For files of one document each, whose line numbers say nothing.
LATEST_FILE = ("landed_at", "path", "line_no")


def latest_arrival(df: DataFrame, keys: list[str], order: tuple[str, ...] = LATEST_LINE) -> DataFrame:
    """One row per key: the latest landed line."""
    return latest_per_key(df, keys, [F.col(c).desc() for c in order])


def arrival() -> Column:
    """When and where a line arrived, as one value that grows with later arrivals."""
    return F.struct("landed_at", "path", "line_no").alias("arrival")


def latest_values(df: DataFrame, keys: list[str], measures) -> DataFrame:
    """One row per key with each measure's latest non-NULL value by ``arrival``, so a corrected file wins."""
    return df.groupBy(*keys).agg(*[F.max_by(m, F.when(F.col(m).isNotNull(), F.col("arrival"))).alias(m) for m in measures])


def num(c: Column, missing=(-999.0, -9999.0)) -> Column:
    """Text to double; blanks, garbage and the missing-value sentinels become NULL."""
    v = F.trim(c).try_cast("double")
    for m in missing:
        v = F.when(v != F.lit(m), v)
    return v


def tenth_even(c: Column) -> Column:
    """Half-to-even rounding to 0.1, as ingest does."""
    return F.rint(c * F.lit(10.0)) / F.lit(10.0)


ISO = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2}))?(?:\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"


def iso_utc(text: Column) -> Column:
    """ISO-8601 text to a zone-less UTC timestamp; an explicit offset is subtracted.

    Bad text gives NULL, whatever the session zone.
    """
    t = F.trim(text)

    def g(i):
        return F.regexp_extract(t, ISO, i)

    sec = F.when(g(6) != "", g(6).cast("int")).otherwise(F.lit(0))
    local = F.try_make_timestamp_ntz(g(1).try_cast("int"), g(2).try_cast("int"), g(3).try_cast("int"),
                                     g(4).try_cast("int"), g(5).try_cast("int"), sec)
    off = g(7)
    digits = F.regexp_replace(off, "[:+-]", "")
    minutes = F.when(off.rlike(r"^[+-]"),
                     (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int"))
                     * F.when(off.startswith("-"), F.lit(-1)).otherwise(F.lit(1))).otherwise(F.lit(0))
    return F.when(t.rlike(ISO), F.timestamp_add("MINUTE", -minutes, local))
