"""Vector codes by Lloyd's rounds over two trees.

Vectors are scaled to integers and cut into parts, each with a codebook of its own.
A round puts the parts of some thousand vectors and the codebook's entries into a
tree of boxes each.  Going down both trees at once, entries too far from a box of parts
are dropped; where one entry is left, the box is assigned whole, by its cached sum.
Only the parts in boxes that stay undecided to the end are compared with the entries
left there.  All arithmetic is on integers, so results do not depend on how rows are
spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.tables import broadcast_if_small, stored

LEAF_ROWS = 24


class BoxTree:
    """Rows of integers split in halves, each box across its widest side.

    Box k of a level holds the rows from ``edges[level][k]`` up to the next edge, in the order ``order``; its halves are the
    boxes 2k and 2k + 1 of the next level.
    """

    def __init__(self, rows: np.ndarray, leaf: int):
        count, self.order = len(rows), np.arange(len(rows))
        depth = max(0, (count // leaf).bit_length() - 1)
        self.edges, self.low, self.high, self.sums = [], [], [], []
        for level in range(depth + 1):
            edges = np.arange(2 ** level + 1) * count >> level
            if level:
                # A half is cut from its whole by the order across the widest side of the whole.
                box = np.repeat(np.arange(len(self.low[-1])), np.diff(self.edges[-1]))
                side = np.argmax(self.high[-1] - self.low[-1], axis=1)[box]
                self.order = self.order[np.lexsort((rows[self.order, side], box))]
            ordered = rows[self.order]
            self.edges.append(edges)
            self.low.append(np.minimum.reduceat(ordered, edges[:-1]))
            self.high.append(np.maximum.reduceat(ordered, edges[:-1]))
            self.sums.append(np.add.reduceat(ordered, edges[:-1]))
        self.rows = ordered
        self.depth = depth


def assign(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of several, and the sum and number of the parts of each entry."""
    codes, sums, counts = np.zeros(len(parts), np.int64), np.zeros_like(entries), np.zeros(len(entries), np.int64)
    if not len(parts):
        return codes, sums, counts
    points, book = BoxTree(parts, LEAF_ROWS), BoxTree(entries, 1)
    box, near = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for step in range(max(points.depth, book.depth) + 1):
        level, shelf = min(step, points.depth), min(step, book.depth)
        if step and step <= points.depth:
            box, near = np.concatenate([2 * box, 2 * box + 1]), np.tile(near, 2)
        if step and step <= book.depth:
            box, near = np.tile(box, 2), np.concatenate([2 * near, 2 * near + 1])
        by = np.argsort(box, kind="stable")
        box, near = box[by], near[by]
        above, below = book.low[shelf][near] - points.high[level][box], points.low[level][box] - book.high[shelf][near]
        least = (np.maximum(np.maximum(above, below), 0) ** 2).sum(axis=1)
        most = (np.maximum(book.high[shelf][near] - points.low[level][box], points.high[level][box] - book.low[shelf][near]) ** 2).sum(axis=1)
        first = np.flatnonzero(np.append(True, box[1:] != box[:-1]))
        reach = np.repeat(np.minimum.reduceat(most, first), np.diff(np.append(first, len(box))))
        keep = least <= reach
        box, near = box[keep], near[keep]

        first = np.flatnonzero(np.append(True, box[1:] != box[:-1]))
        single = np.diff(np.append(first, len(box))) == 1
        size = np.diff(book.edges[shelf])
        decided = first[single & (size[near[first]] == 1)]
        if len(decided):
            entry = book.order[book.edges[shelf][near[decided]]]
            edges, whole = points.edges[level], box[decided]
            held = edges[whole + 1] - edges[whole]
            np.add.at(sums, entry, points.sums[level][whole])
            np.add.at(counts, entry, held)
            at = np.repeat(edges[whole] - np.cumsum(held) + held, held) + np.arange(held.sum())
            codes[points.order[at]] = np.repeat(entry, held)
            rest = np.ones(len(box), bool)
            rest[decided] = False
            box, near = box[rest], near[rest]
        if not len(box):
            return codes, sums, counts

    # Every part of an undecided box against every entry left for the box.
    size = np.diff(book.edges[-1])[near]
    entry = book.order[np.repeat(book.edges[-1][near] - np.cumsum(size) + size, size) + np.arange(size.sum())]
    box = np.repeat(box, size)
    first = np.flatnonzero(np.append(True, box[1:] != box[:-1]))
    choices, open_boxes = np.diff(np.append(first, len(box))), box[first]
    held = points.edges[-1][open_boxes + 1] - points.edges[-1][open_boxes]
    at = np.repeat(points.edges[-1][open_boxes] - np.cumsum(held) + held, held) + np.arange(held.sum())
    choices, first = np.repeat(choices, held), np.repeat(first, held)
    start = np.cumsum(choices) - choices
    pick = np.repeat(first - start, choices) + np.arange(choices.sum())
    far = ((points.rows[np.repeat(at, choices)] - entries[entry[pick]]) ** 2).sum(axis=1)
    best = np.minimum.reduceat(far * len(entries) + entry[pick], start) % len(entries)
    codes[points.order[at]] = best
    np.add.at(sums, best, points.rows[at])
    np.add.at(counts, best, 1)
    return codes, sums, counts


def _scaled(vectors: pa.Array, scale: int, entries: int) -> np.ndarray:
    """floor(scale * x) of every component, as long as all distances between such vectors fit 64 bits."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    rows = flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)
    if len(flat) and 4 * np.abs(flat).max() ** 2 * rows.shape[1] * entries >= 2.0 ** 62:
        raise ArithmeticError("components are too large for exact 64-bit distances")
    return rows.astype(np.int64)


def usable_rows(table: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(vec_id, label, v) of the rows with a vector that holds neither NULL nor non-finite components.

    Vectors of another length than most cannot share a codebook with them and are left out too.
    """
    rows = table.select(F.col(key).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    rows = rows.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("v") > 0))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual["n"] if usual else 0))


def compress_vectors(spark: SparkSession, table: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                     key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Every usable vector as one code a part: (vec_id, label, code, error, label_error, codebooks_sha256).

    The codebooks start as the parts of the rows with the smallest ids (equal ids: smallest vectors) and
    are moved ``rounds`` times to the floored means of the parts nearest to them; unused entries stay.  code holds two
    hexadecimal digits a part, error the squared distance to what the code stands for, label_error its sum over
    the rows with an equal label, NULL included, and codebooks_sha256 all final entries, by part, entry and position.
    Repeated rows are coded each; an empty table gives no rows.  ``parts`` must divide the vectors' length.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of two hexadecimal digits names at most 256 entries")
    rows = usable_rows(table, key, vector, label)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).select("v").toArrow()["v"].combine_chunks()
    size, rest = divmod(len(first[0]) if len(first) else parts, parts)
    if rest:
        raise ValueError(f"vectors cannot be cut into {parts} equal parts")
    #: Codebooks by part, entry and position.
    books = _scaled(first, scale, entries).reshape(len(first), parts, size).transpose(1, 0, 2)

    for _ in range(rounds if len(first) else 0):
        def summed(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((*books.shape[:2], size + 1), np.int64)
            for batch in batches:
                whole = _scaled(batch.column(0), scale, entries)
                for part, book in enumerate(books if len(whole) else []):
                    _, sums, counts = assign(whole[:, part * size:(part + 1) * size], book)
                    totals[part, :, :size] += sums
                    totals[part, :, size] += counts
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["slot", "total"])

        found = rows.select("v").mapInArrow(summed, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))
        totals = np.zeros((*books.shape[:2], size + 1), np.int64)
        for slot, total in found.collect():  # One number for each component and entry.
            totals.flat[slot] = total
        used = totals[..., size:] > 0
        books = np.where(used, totals[..., :size] // np.maximum(totals[..., size:], 1), books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _scaled(batch.column(2), scale, entries)
            codes, error = np.zeros((len(whole), parts), np.uint8), np.zeros(len(whole), np.int64)
            for part, book in enumerate(books if len(whole) else []):
                own = whole[:, part * size:(part + 1) * size]
                codes[:, part] = found = assign(own, book)[0]
                error += ((own - book[found]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                              pa.array(error)], ["vec_id", "label", "code", "error"])

    kind = rows.schema["label"].dataType.simpleString()
    codes = stored(spark, rows.select("vec_id", "label", "v").mapInArrow(coded, f"vec_id long, label {kind}, code string, error long"), "vector-codes")
    by_label = stored(spark, codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
