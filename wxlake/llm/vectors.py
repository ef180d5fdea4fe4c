"""Nearest vectors by inner product over balanced, overlapping posting lists.

Centroids are fitted on a bounded sample.  Every vector is filed in the list of
its nearest centroid and of those nearly as near, so that a neighbour across a
boundary is still found.  A query walks a graph of the centroids in memory and
reads every list whose centroid is within a distance ratio of the nearest.  The
ratio is fitted on the sample to the recall asked for.  Lists and their queries
are compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.llm.tables import stored

SAMPLE_ROWS = 20_000
BLOCK_ROWS = 8_192


@dataclass
class CentroidGraph:
    """Centroids of the space in which the nearest point has the largest inner product."""

    centroids: np.ndarray
    links: np.ndarray  # [centroid, centroid] booleans
    longest: float  # largest norm: vectors get one more coordinate that brings them to it
    boundary: float
    copies: int
    ratio: float = 1.0

    def lifted(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0))
        return np.column_stack([vectors, rest])

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector number, list) for each list that files a vector: at most ``copies``, the nearest always."""
        far = _distances(self.lifted(vectors), self.centroids)
        near = np.argsort(far, axis=1, kind="stable")[:, :self.copies]
        distance = np.take_along_axis(far, near, 1)
        row, place = np.nonzero(distance <= distance[:, :1] * self.boundary + 1e-12)
        return row, near[row, place]

    def search(self, queries: np.ndarray) -> np.ndarray:
        """[query, list] booleans: the lists to read.

        Starts from a few centroids and follows the links of every centroid
        within the ratio of the nearest seen so far.
        """
        lifted = self.lifted(queries, query=True)
        far = np.full((len(queries), len(self.centroids)), np.inf)
        reached = np.zeros(far.shape, dtype=bool)
        reached[:, ::max(1, len(self.centroids) // 8)] = True
        done = np.zeros(far.shape, dtype=bool)
        while True:
            query, centroid = np.nonzero(reached & np.isinf(far))
            far[query, centroid] = ((lifted[query] - self.centroids[centroid]) ** 2).sum(1)
            open_ = (far <= far.min(axis=1, keepdims=True) * self.ratio + 1e-12) & ~done
            if not open_.any():
                return done & (far <= far.min(axis=1, keepdims=True) * self.ratio + 1e-12)
            done |= open_
            reached |= open_.astype(np.float32) @ self.links.astype(np.float32) > 0


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((points ** 2).sum(1)[:, None] + (centroids ** 2).sum(1) - 2 * points @ centroids.T, 0)


def fit(sample: np.ndarray, longest: float, lists: int, copies: int = 4, boundary: float = 1.5, neighbours: int = 20,
        recall: float = 0.97, seed: int = 5) -> CentroidGraph:
    """Centroids by k-means that charges full lists, their graph, and the ratio that finds ``recall`` of true neighbours."""
    rng = np.random.default_rng(seed)
    graph = CentroidGraph(np.zeros((1, 1)), np.zeros((1, 1), bool), longest, boundary, copies)
    points = graph.lifted(sample)
    lists = max(1, min(lists, len(np.unique(points, axis=0)), len(points) // 4 or 1))
    centroids = points[rng.choice(len(points), lists, replace=False)]
    charge = np.zeros(lists)
    for _ in range(10):
        far = _distances(points, centroids)
        owner = np.argmin(far + charge, axis=1)
        sizes = np.bincount(owner, minlength=lists)
        charge += 0.05 * far.min(axis=1).mean() * (sizes * lists / len(points) - 1).clip(-1, 3)
        for k in np.flatnonzero(sizes):
            centroids[k] = points[owner == k].mean(axis=0)
    between = np.argsort(_distances(centroids, centroids), axis=1)[:, 1:13]
    links = np.zeros((lists, lists), dtype=bool)
    links[np.repeat(np.arange(lists), between.shape[1]), between.ravel()] = True
    graph.centroids, graph.links = centroids, links | links.T

    asked = rng.choice(len(sample), min(300, len(sample)), replace=False)
    likeness = sample[asked] @ sample.T
    likeness[np.arange(len(asked)), asked] = -np.inf
    nearest = np.argsort(-likeness, axis=1)[:, :min(neighbours, len(sample) - 1)]
    row, of = graph.lists_of(sample)
    filed = np.zeros((len(sample), lists), dtype=bool)
    filed[row, of] = True
    far = _distances(graph.lifted(sample[asked], query=True), centroids)
    needed = np.where(filed[nearest], far[:, None, :], np.inf).min(axis=2) / np.maximum(far.min(axis=1), 1e-12)[:, None]
    graph.ratio = float(np.quantile(needed, recall)) if needed.size else 1.0
    return graph


def usable_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, v) of the rows with an id and a vector that is not NULL, zero or partly NULL or non-finite.

    Vectors of another length than most have cannot be compared and take no part.
    """
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).where(F.col("id").isNotNull())
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("v", lambda x: x != 0))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual["n"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of each query's ``k`` best vectors but itself; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    vectors, ids, found = vectors[order], ids[order], []
    for at in range(0, len(queries), 512):
        part, part_ids = queries[at:at + 512], query_ids[at:at + 512]
        score = part @ vectors.T
        score[part_ids[:, None] == ids[None, :]] = -np.inf
        least = np.partition(score, -k, axis=1)[:, -k] if score.shape[1] > k else np.full(len(part), -1e300)
        # The product may round equal vectors differently, so those near the limit are scored again one by one.
        row, col = np.nonzero(score >= (least - 1e-9 * np.maximum(1, np.abs(least)))[:, None])
        row, col = row[np.isfinite(score[row, col])], col[np.isfinite(score[row, col])]
        exact = np.concatenate([(part[row[i:i + 65536]] * vectors[col[i:i + 65536]]).sum(axis=1)
                                for i in range(0, len(row), 65536)] or [np.zeros(0)])
        by = np.lexsort((col, -exact, row))
        row, col, exact = row[by], col[by], exact[by]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((part_ids[row[keep]], ids[col[keep]], exact[keep]))
    return tuple(np.concatenate([f[i] for f in found]) for i in range(3))


def _lists(count: int) -> int:
    """How many lists to keep: one for a few vectors, 64 from some thousands on, then one for every 20,000, at most 2,048."""
    return min(max(count // 20_000, min(64, count // 50), 1), 2_048)


def nearest_vectors(spark: SparkSession, table: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for every row for which ``is_query`` holds.

    ``is_query`` is a condition on ``id``.  Nearness is the inner product in
    double precision; a query is not its own neighbour; equal scores rank the
    smaller id first.  Repeated ids count as one row, the one with the smallest
    vector.  Rows whose vectors cannot be used take no part; with fewer than
    ``k`` others a query gets them all, and a table without queries gives no rows.
    """
    vectors = stored(spark, usable_vectors(table, key, vector).groupBy("id").agg(F.min("v").alias("v")), "vectors")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    count, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if count < 2:
        return spark.createDataFrame([], schema)
    sample = np.array([r["v"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()], dtype=np.float64)
    graph = spark.sparkContext.broadcast(fit(sample, longest, _lists(count), neighbours=k))

    def filing(search: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 2_048):
                    part = batch.slice(at, 2_048)
                    points = _matrix(part.column(1))
                    row, of = np.nonzero(graph.value.search(points)) if search else graph.value.lists_of(points)
                    yield pa.RecordBatch.from_arrays([pa.array(of, pa.int32()), *part.take(pa.array(row)).columns],
                                                     ["list", "id", "v"])
        return run

    filed_type = f"list int, id long, v {vectors.schema['v'].dataType.simpleString()}"
    filed = stored(spark, vectors.mapInArrow(filing(False), filed_type), "posting-lists")
    asked = stored(spark, vectors.where(is_query).mapInArrow(filing(True), filed_type), "queries-by-list")

    # One row per list, of which there are at most 2,048: how many blocks its vectors and its queries fill.
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    sizes = F.broadcast(blocks(filed, "v_blocks").join(blocks(asked, "q_blocks"), "list"))
    v_own, q_own = (F.pmod(F.xxhash64("id"), n).cast("int") for n in ("v_blocks", "q_blocks"))
    v_cells = filed.join(sizes, "list").select("list", v_own.alias("v_block"), F.explode(
        F.sequence(F.lit(0), F.col("q_blocks") - 1)).alias("q_block"), "id", "v")
    q_cells = asked.join(sizes, "list").select("list", F.explode(
        F.sequence(F.lit(0), F.col("v_blocks") - 1)).alias("v_block"), q_own.alias("q_block"), "id", "v")

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        else:
            q, c = queries.combine_chunks(), candidates.combine_chunks()
            found = best_matches(_matrix(q["v"].chunk(0)), q["id"].to_numpy(), _matrix(c["v"].chunk(0)), c["id"].to_numpy(), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    cell = ["list", "v_block", "q_block"]
    found = q_cells.groupBy(*cell).cogroup(v_cells.groupBy(*cell)).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
