"""CLIMAT matrices: one ';' file per parameter, a row per year (monthly) or per WMO station
(normals) and one column per month with German month abbreviations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.sources.feeds.common import arrival
from wxlake.sources.feeds.delimited import column, number, with_header

# Month column names, January to December.
MONTHS = ["Jan", "Feb", "Mrz", "Apr", "Mai", "Jun", "Jul", "Aug", "Sep", "Okt", "Nov", "Dez"]
PARAMETERS = ("prcp", "tavg", "tmax", "tmin", "pres", "tsun")


def parameter_from_path():
    """The parameter a file holds: its folder name (one of PARAMETERS)."""
    return F.regexp_extract(F.col("path"), r"/(prcp|tavg|tmax|tmin|pres|tsun)/[^/]+$", 1)


def months_to_rows(rows: DataFrame, ids: list[str]) -> DataFrame:
    """Twelve month columns to (month, value) rows; empty cells stay as NULL values."""
    cells = F.array(*[F.struct(F.lit(i + 1).alias("month"), number(column(m)).alias("value"))
                      for i, m in enumerate(MONTHS)])
    return rows.select(*ids, parameter_from_path().alias("parameter"), arrival(), F.explode(cells).alias("c")) \
        .select(*ids, "parameter", "arrival", "c.month", "c.value")


def _aligned_on_prcp(long: DataFrame, keys: list[str]) -> DataFrame:
    """Parameters as columns, left-joined onto precipitation: keys without a prcp cell are lost."""
    wide = long.groupBy(*keys).agg(
        F.max(F.when(F.col("parameter") == "prcp", F.lit(True))).alias("has_prcp"),
        *[F.max_by("value", F.when((F.col("parameter") == p) & F.col("value").isNotNull(), F.col("arrival"))).alias(p)
          for p in PARAMETERS])
    return wide.filter(F.col("has_prcp")).drop("has_prcp").withColumn("tsun", F.col("tsun") * 60)


def climat_monthly_values(lines: DataFrame) -> DataFrame:
    """Files ``.../<parameter>/<wmo>.csv`` to (wmo, year, month, measures)."""
    rows = with_header(lines, ";", F.trim(F.split(F.col("line"), ";")[0]) == "Jahr")
    rows = rows.withColumn("wmo", F.regexp_extract("path", r"([^/]+)\.csv$", 1)) \
        .withColumn("year", F.trim(F.col("fields")[0]).try_cast("int")).filter(F.col("year").isNotNull())
    return _aligned_on_prcp(months_to_rows(rows, ["wmo", "year"]), ["wmo", "year", "month"])


def climat_normals_values(lines: DataFrame) -> DataFrame:
    """Files ``.../<parameter>/...`` with one row per WMO station to (wmo, month, measures)."""
    rows = with_header(lines, ";", F.trim(F.split(F.col("line"), ";")[0]) == "Station")
    rows = rows.withColumn("wmo", F.trim(F.col("fields")[0])).filter(F.col("wmo") != "")
    return _aligned_on_prcp(months_to_rows(rows, ["wmo"]), ["wmo", "month"])
