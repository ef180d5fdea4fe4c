"""Delimited text files whose columns are found by header name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_header(lines: DataFrame, sep: str, is_header: Column) -> DataFrame:
    """Data lines of each file with ``fields`` (trimmed) and the file's ``header`` (trimmed names).

    The header is the first line of the file for which ``is_header`` holds;
    lines before it are skipped.  Headers (one row per file) are joined
    plainly: counting them first would scan every line once more, while AQE
    broadcasts them from their measured size, or else splits the lines of a
    very large file over several tasks (skew join), so no file's lines land
    in a single task.
    """
    split = F.transform(F.split(F.col("line"), sep), lambda x: F.trim(x))
    tagged = lines.withColumn("__is_header", is_header)
    headers = tagged.filter("__is_header").groupBy("path").agg(
        F.min_by(split, F.col("line_no")).alias("header"), F.min("line_no").alias("__header_no"))
    data = tagged.filter(~F.col("__is_header")).withColumn("fields", split)
    return data.join(headers, "path").filter(F.col("line_no") > F.col("__header_no")) \
        .drop("__is_header", "__header_no")


def column(name: str) -> Column:
    """The field under header ``name`` (NULL when the file has no such column)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def number(text: Column, decimal_comma: bool = False, missing=("-999", "---", "")) -> Column:
    t = F.trim(text)
    if decimal_comma:
        t = F.translate(t, ",", ".")
    v = t.try_cast("double")
    return F.when(~t.isin(*missing) & (v != F.lit(-999.0)) & (v != F.lit(-9999.0)), v)
