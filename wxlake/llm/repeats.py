"""Byte strings of a given length that already occurred earlier in the corpus.

Every window of ``length`` bytes belongs to the smallest hash among its 32-byte
strings, so equal windows belong to equal hashes wherever they stand.  A text
thus falls into short runs of windows, one row each.  Runs whose hash is unique
hold nothing repeated, and a run that equals an earlier one as a whole repeats all
its windows.  Only first occurrences that share a hash are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.llm.tables import stored, text_key

GRAM = 32
_K = np.uint64(0x9E3779B97F4A7C15)


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(29))) * _K + right
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on, joined from strings of powers of two."""
    powers = {1: (data.astype(np.uint64) + np.uint64(1)) * _K}
    while 2 * max(powers) <= length:
        n = max(powers)
        powers[2 * n] = _mix(powers[n][:-n], powers[n][n:])
    count, at, found = len(data) - length + 1, 0, None
    for n in sorted(powers, reverse=True):
        if length - at >= n:
            part = powers[n][at:at + count]
            found, at = part if found is None else _mix(found, part), at + n
    return found


def _sliding(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``span`` consecutive values."""
    size = 1
    while 2 * size <= span:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:len(values) - span + size], values[span - size:]) if span > size else values


def window_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(gram, content, first, last, inner) per run of windows with the same smallest hash.

    ``content`` is a hash of all the run's bytes; ``inner`` marks runs that may
    hold the same window twice.
    """
    grams, span = string_hashes(data, GRAM), length - GRAM + 1
    least = _sliding(grams, span, np.minimum)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], len(least)) - 1
    around = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    places = np.flatnonzero(_sliding(around, span, np.maximum) == grams)
    twice = places[:-1][grams[places[1:]] == grams[places[:-1]]]
    inner = np.searchsorted(twice, first) < np.searchsorted(twice, last + span)
    # A run's bytes are covered by its first and last window unless it is longer than a window.
    windows = string_hashes(data, length)
    content = _mix(_mix(windows[first], windows[last]), (last - first).astype(np.uint64))
    long = last - first > length
    for i in np.flatnonzero(long):
        between = windows[first[i]:last[i]:length]
        content[i] += _mix(between, np.arange(len(between), dtype=np.uint64)).sum(dtype=np.uint64)
    return least[first], content, first, last, inner | long


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def repeated_bytes(spark: SparkSession, docs: DataFrame, length: int = 100) -> DataFrame:
    """(row, covers): per text the window starts that repeat an earlier window.

    Covers are ranges (first, last, some): all starts of a range if ``some`` is NULL, else those whose bit,
    counted from ``first``, is set in it.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                data = np.frombuffer(_bytes(text.as_py()), dtype=np.uint8)
                if len(data) >= length:
                    gram, content, first, last, inner = window_runs(data, length)
                    same = pa.array(np.full(len(gram), i))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(same), batch.column(1).take(same), pa.array(gram.view(np.int64)),
                         pa.array(content.view(np.int64)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                         pa.array(inner)], ["row", "doc_id", "gram", "content", "first", "last", "inner"])

    keyed = docs.select(text_key().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    place = F.struct("doc_id", "row", "first")
    found = keyed.mapInArrow(runs, "row long, doc_id long, gram long, content long, first int, last int, inner boolean")
    # One shuffle brings equal hashes together; what is unique goes no further.
    gram, whole = Window.partitionBy("gram"), Window.partitionBy("gram", "content")
    shared = found.select("*", F.count("*").over(gram).alias("n"), (
        F.max("inner").over(gram) | (F.min("content").over(gram) != F.max("content").over(gram))).alias("mixed")).where("n > 1 or mixed")
    runs_left = stored(spark, shared.select("row", "gram", "first", "last", "mixed", (~place.eqNullSafe(F.min(place).over(whole))).alias(
        "settled")).where("settled or mixed").drop("mixed"), "shared-runs")
    settled = runs_left.where("settled").select("row", "first", "last", F.lit(None).cast("long").alias("some"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                data, n = _bytes(text), len(ranges)
                first = [r["first"] for r in ranges]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * n, pa.int64()), pa.array([doc_id] * n, pa.int64()), pa.array([r["gram"] for r in ranges], pa.int64()),
                     pa.array(first, pa.int32()), pa.array([data[r["first"]:r["last"] + length] for r in ranges], pa.binary())],
                    ["row", "doc_id", "gram", "start", "part"])

    open_runs = runs_left.where("not settled").groupBy("row").agg(F.collect_list(F.struct("gram", "first", "last")).alias("ranges"))
    # Equal windows have equal hashes, so the bytes of a run travel once and its windows are told apart where they arrive.
    single = keyed.join(open_runs, "row").select("row", "doc_id", "text", "ranges").mapInArrow(
        parts, "row long, doc_id long, gram long, start int, part binary").repartition("gram").select(
        "*", F.explode(F.sequence(F.lit(0), F.length("part") - length)).alias("k")).select(
        "row", "doc_id", "gram", (F.col("start") + F.col("k")).alias("first"), F.xxhash64(F.substring("part", F.col("k") + 1, F.lit(length))).alias("window"))
    again = single.select("row", "gram", "first", (~place.eqNullSafe(F.min(place).over(Window.partitionBy("gram", "window")))).alias("again"))
    block = F.col("first") - F.col("first") % 64
    later = again.where("again").groupBy("gram", "row", block.alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, first % 64)")).alias("some")).select(
        "row", F.col("block").alias("first"), (F.col("block") + 63).alias("last"), "some")
    return settled.union(later).groupBy("row").agg(F.collect_list(F.struct("first", "last", "some")).alias("covers"))


def without_repeats(spark: SparkSession, docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per row of ``docs`` (doc_id, text; more columns are ignored).

    A byte goes if a string of ``length`` bytes around it also starts earlier: in
    a document with a smaller doc_id, or further ahead in its own.  Strings are
    judged on the input, not on what is left.  ``kept`` holds the other bytes.
    NULL and empty texts have no bytes; rows that agree in doc_id and text are
    judged as one; a NULL doc_id comes first.
    """
    covers = repeated_bytes(spark, docs, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(_bytes(text), dtype=np.uint8)
                edge = np.zeros(len(data) + 1, dtype=np.int32)
                if ranges:
                    whole = [(r["first"], r["last"]) for r in ranges if r["some"] is None]
                    some = [(r["first"], r["some"]) for r in ranges if r["some"] is not None]
                    first, last = np.array(whole, dtype=np.int64).reshape(-1, 2).T
                    block, bits = np.array(some, dtype=np.int64).reshape(-1, 2).T
                    of, bit = np.nonzero((bits[:, None] >> np.arange(64)) & 1)
                    np.add.at(edge, np.concatenate([first, block[of] + bit]), 1)
                    np.add.at(edge, np.concatenate([last, block[of] + bit]) + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                rows.append((doc_id, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 4 + (pa.binary(),))] if rows else
                [pa.array([], t) for t in (pa.int64(),) * 4 + (pa.binary(),)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    keyed = docs.select(text_key().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    return keyed.join(covers, "row", "left").select("doc_id", "text", "covers").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
