"""Helpers the training-data operators share: stored intermediate tables and plain column expressions."""

from __future__ import annotations

import string
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.session import work_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage with files that survive a lost executor, and gives the
    optimizer the true size of what follows.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def crc_remainder(key: Column, divisor: int) -> Column:
    """crc32 of the key written as text, modulo ``divisor`` (NULL counts as empty text)."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % divisor


def groups(texts: list[str | None], chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """``texts`` in order, in lists of about ``chars`` characters, or of one text if it is longer."""
    start = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text or "") > chars:
            yield texts[start:at]
            start, size = at, 0
        size += len(text or "")
    if texts:
        yield texts[start:]


def text_key() -> Column:
    """A row's identity as a hash of ``doc_id`` and ``text``: the same on every reading, equal only for repeated rows."""
    return F.xxhash64(F.col("doc_id"), F.col("text").cast("string"))


def broadcast_if_small(stored_table: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """A stored table of a few numbers per row, marked for broadcast if it has at most ``max_rows`` rows.

    Counting a stored table reads only file footers.  A larger table is left to
    Spark's shuffle joins.
    """
    return F.broadcast(stored_table) if stored_table.count() <= max_rows else stored_table
