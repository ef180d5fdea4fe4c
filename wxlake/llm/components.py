"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.tables import stored


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("dst", "src")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("src"), F.col("low").alias("dst")).distinct())


def _toward_parent(edges: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them (every ``dst`` is below its ``src``)."""
    least = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(least, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.union(least.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (src, dst): root is the smallest node reachable.

    Each round is a handful of joins and aggregates over the links; a hub's
    links are never gathered in one place.  The links of a round are stored, so
    a lost executor costs one round at most.  Self-links and repeats are fine;
    an empty table gives an empty result.
    """
    current = stored(spark, edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"),
                                                             F.least("src", "dst").alias("dst")).distinct(), "links")
    before = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        current = stored(spark, _toward_parent(_toward_smallest(current)), "links")
    roots = current.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
