"""Near-duplicate documents by SimHash fingerprints, compared as vertical bit planes.

A fingerprint holds, for each of 64 bits, whether most of the document's word
shingles have that bit set in their hash.  Two fingerprints link when they
differ in few bits.  Fingerprints meet in groups that agree on all but
``radius`` of eight bytes, so a group holds at most 256**radius different
values whatever the corpus looks like.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.components import connected_components
from wxlake.llm.tables import stored

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_ONE = np.uint64(1)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles (unsigned); zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[min(words_per_shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.ascontiguousarray(hashes[at:at + (1 << 16)]).view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * counts > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words_per_shingle: int = 3, name: str = "bits") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed long in column ``name``."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words_per_shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(name, bits(F.col("text").cast("string")))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Fingerprints as [block, 64] words: bit j of word i is bit i of the block's j-th fingerprint."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    packed = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")[:, :, 0]


def within_radius(planes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """For each row of planes and its query, the mask of members at most ``radius`` bits away.

    The distances of a row's 64 members grow together in carry-save counters,
    one bitwise word per digit; a row is abandoned once all its members exceed
    the radius.
    """
    found = np.zeros(len(planes), dtype=np.uint64)
    live = np.arange(len(planes))
    digits = [np.zeros(len(planes), dtype=np.uint64) for _ in range((radius + 1).bit_length())]
    over = np.zeros(len(planes), dtype=np.uint64)
    for bit in range(64):
        wanted = np.where((queries[live] >> np.uint64(bit)) & _ONE, _ALL, np.uint64(0))
        carry = planes[live, bit] ^ wanted
        above, tied = np.zeros_like(over), np.full_like(over, _ALL)
        for k, digit in enumerate(digits):
            digits[k], carry = digit ^ carry, digit & carry
        over |= carry
        for k in reversed(range(len(digits))):
            limit = _ALL if radius >> k & 1 else np.uint64(0)
            above |= tied & digits[k] & ~limit
            tied &= ~(digits[k] ^ limit)
        over |= above
        if bit % 8 == 7:
            keep = over != _ALL
            if not keep.all():
                live, over, digits = live[keep], over[keep], [d[keep] for d in digits]
            if not len(live):
                return found
    found[live] = ~over
    return found


def _links_of_small(groups: list[np.ndarray], radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links inside groups of at most 64 members, all groups of a batch compared at once."""
    if not groups:
        return
    planes = np.concatenate([bit_planes(g) for g in groups])
    sizes = np.array([len(g) for g in groups])
    members = np.zeros((len(groups), 64), dtype=np.uint64)
    for i, g in enumerate(groups):
        members[i, :len(g)] = g
    for q in range(1, int(sizes.max())):
        rows = np.flatnonzero(sizes > q)
        near = within_radius(planes[rows], members[rows, q], radius) & np.uint64((1 << q) - 1)
        for j in range(q):
            hit = rows[(near >> np.uint64(j)) & _ONE == _ONE]
            if len(hit):
                yield members[hit, q], members[hit, j]


def _links_of_large(group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A spanning star for each connected part of a large group: every member is compared with all, none is paired."""
    planes = bit_planes(group)
    left = np.full(len(planes), _ALL)
    if len(group) % 64:
        left[-1] = np.uint64((1 << len(group) % 64) - 1)
    for root in range(len(group)):
        if not int(left[root // 64]) >> root % 64 & 1:
            continue
        left[root // 64] &= ~np.uint64(1 << root % 64)
        queue = [root]
        while queue:
            near = within_radius(planes, np.full(len(planes), group[queue.pop()]), radius) & left
            left &= ~near
            at = np.flatnonzero(np.unpackbits(near.astype("<u8").view(np.uint8), bitorder="little"))
            if len(at):
                queue.extend(at.tolist())
                yield group[at], np.full(len(at), group[root])


def fingerprint_links(distinct_bits: DataFrame, radius: int = 2) -> DataFrame:
    """(src, dst) links that connect all fingerprints (column ``bits``) at most ``radius`` bits apart.

    Two such fingerprints agree on at least 8 - radius whole bytes, so they
    meet in the group of one choice of bytes.  Small groups give their links,
    large ones a spanning star per connected part: connectivity is exact and
    no group emits all its pairs.
    """
    masks = [sum(0xFF << 8 * b for b in range(8) if b not in free) for free in combinations(range(8), radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct_bits.select("bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(signed)])).alias("key"))
    groups = (keyed.groupBy("key").agg(F.sort_array(F.collect_list("bits")).alias("members"))
              .where(F.size("members") > 1).select("members").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.array(m.as_py(), dtype=np.int64).view(np.uint64) for m in batch.column(0)]
            found = list(_links_of_small([g for g in lists if len(g) <= 64], radius))
            for g in lists:
                if len(g) > 64:
                    found.extend(_links_of_large(g, radius))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[i] for f in found]).view(np.int64)) for i in (0, 1)], ["src", "dst"])

    return groups.mapInArrow(run, "src long, dst long")


def _classes(spark: SparkSession, marked: DataFrame, radius: int) -> DataFrame:
    """(bits, component_id) for every fingerprint of ``marked`` (doc_id, bits)."""
    values = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(spark, fingerprint_links(values.select("bits"), radius))
    values = values.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits"))
    smallest = values.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return values.join(smallest, "root").select("bits", "component_id")


def near_duplicates(spark: SparkSession, docs: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, bits, component_id) for every row of ``docs`` (doc_id, text; more columns are ignored).

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; component_id is the smallest doc_id reachable over such links, the
    document's own included.  Texts that are NULL or hold no words share the
    fingerprint zero.  Rows with a NULL doc_id are members like any other; a
    component of only such rows has a NULL id.  An empty table gives no rows.
    """
    marked = stored(spark, with_fingerprints(docs.select("doc_id", "text"), words_per_shingle).drop("text"),
                    "fingerprints")
    return marked.join(_classes(spark, marked, radius), "bits").select("doc_id", "bits", "component_id")


def one_of_each(spark: SparkSession, docs: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Where that doc_id repeats inside the group, the row with the smallest
    fingerprint stays, or one of several with equal fingerprints.  A group whose
    rows all lack a doc_id keeps one of them.
    """
    marked = stored(spark, with_fingerprints(docs, words_per_shingle, "_simhash"), "fingerprinted")
    known = marked.select("doc_id", F.col("_simhash").alias("bits"))
    first = (known.join(_classes(spark, known, radius), "bits").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("bits")).alias("nameless"))
             .agg(F.min("bits").alias("_first_bits")))
    same = (marked["_simhash"] == first["_first_bits"]) & marked["doc_id"].eqNullSafe(first["component_id"])
    return marked.join(first, same, "left_semi").dropDuplicates(["doc_id", "_simhash"]).drop("_simhash")
