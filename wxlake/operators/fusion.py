"""Source fusion and upserts.

Fusion keeps, per key and column, the non-NULL value of the best-ranked
source.  It is one hash aggregate of ``min_by(value, order)`` where the order
is NULL for NULL values, so the result is independent of row order and of
partitioning.  Sources rarely repeat a key, so rows are dealt out by key before
they are grouped: grouping each input split first would hold all its keys, wide
as their aggregates are, and merge next to none.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _guarded(value: str, order: str) -> Column:
    return F.when(F.col(value).isNotNull(), F.col(order))


def fuse(df: DataFrame, keys: Iterable[str], measures: Iterable[str], order: str = "ord",
         source: str | None = "src", extra: Iterable[Column] = (), together: Iterable[str] = ()) -> DataFrame:
    """Per key and measure, the non-NULL value with the smallest ``order``.

    With ``source`` set, ``<measure>__src`` holds the winning row's source bit.
    ``together`` names columns that follow from the keys: rows that are equal in
    them stay in one task, and so do their results, which carry these columns.
    """
    keys, together = list(keys), list(together)
    aggs: list[Column] = []
    for m in measures:
        aggs.append(F.min_by(m, _guarded(m, order)).alias(m))
        if source:
            aggs.append(F.min_by(source, _guarded(m, order)).alias(f"{m}__src"))
    return df.repartition(*(together or keys)).groupBy(*keys, *together).agg(*aggs, *extra)


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns a frame lacks become NULL."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def upsert(stored: DataFrame, new: DataFrame, keys: list[str], measures: list[str],
           columns: list[str] | None = None) -> DataFrame:
    """Merge ``new`` into ``stored``: per key and column the latest non-NULL value wins.

    ``new`` holds at most one row per key.  NULL never overwrites a stored
    value and new keys are inserted.  Only ``columns`` (default: all
    measures) are taken from ``new``; the other measures keep stored values.
    """
    columns = measures if columns is None else columns
    s = stored.select(*keys, *measures).withColumn("__seq", F.lit(0))
    n = new.select(*keys, *[F.col(m) if m in columns else F.lit(None).cast(stored.schema[m].dataType).alias(m)
                            for m in measures]).withColumn("__seq", F.lit(1))
    both = s.unionByName(n)
    return both.repartition(*keys).groupBy(*keys).agg(*[F.max_by(m, _guarded(m, "__seq")).alias(m) for m in measures])


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the one ranking first by ``order`` (e.g. latest arrival)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")
