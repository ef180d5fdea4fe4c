"""Token-id files: fixed-width bit-packed blocks with random access.

A corpus is a table of blocks in ascending document order.  A block holds the
ids of some whole documents, each id in the fewest bits that the vocabulary
needs, so token i of a block starts at bit i * width and any slice unpacks with
numpy.  Columns: ``shard`` and ``block`` (their order is the corpus order),
``width``, ``doc_ids``, ``ends`` (running token count after each document) and
``packed``.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.llm.tables import broadcast_if_small, groups, stored

BLOCK_TOKENS = 1 << 18
_BLOCKS = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("width", pa.int32()),
                     ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())])


def id_width(vocabulary_size: int) -> int:
    """The fewest bits that hold every id of the vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` as consecutive little-endian fields of ``width`` bits."""
    if width in (8, 16, 32):
        return np.asarray(ids).astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4), axis=1,
                         bitorder="little", count=width)
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``end`` of a packed block, read without touching the ids before them."""
    end = len(packed) * 8 // width if end is None else end
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", end - start, start * width // 8).astype("<u4")
    first = start * width // 8
    data = np.frombuffer(packed, np.uint8, -(-end * width // 8) - first, first)
    skip = start * width - first * 8
    bits = np.unpackbits(data, bitorder="little")[skip:skip + (end - start) * width].reshape(-1, width)
    whole = np.zeros((len(bits), 32), np.uint8)
    whole[:, :width] = bits
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


class WordEncoder:
    """Encodes texts with a tokenizers-library file whose splits never cross blanks and line ends.

    Each distinct run of other characters is encoded once and then looked up.
    For a vocabulary of lower-case words, a run of Latin letters goes straight to
    the library's BPE model, without the normalizer and split pattern that would
    only lower-case it; full stops and commas after it are looked up apart.
    """

    def __init__(self, definition: str, cache_size: int = 1_000_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.cache_size = cache_size
        self.known: dict[str, bytes] = {}
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0x61, 0x250) if chr(c).isalpha()}
        probes = ["straße", "Éléphants", "ÑANDÚ", "the", "Ǆungla"]
        self.letter_words = all(self._word(w) == self._whole([w])[0] for w in probes)

    def _word(self, word: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word.lower().translate(self.letters))]).tobytes()

    def _whole(self, chunks: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def _learn(self, chunks: set[str]) -> None:
        known, others = self.known, []
        tails = {}
        for chunk in chunks:
            word = chunk.rstrip(".,")
            if self.letter_words and word.isalpha() and max(word) < "\u0250" and word.lower().isalpha():
                tail = chunk[len(word):]
                if tail not in tails:
                    tails[tail] = self._whole([tail])[0]
                known[chunk] = self._word(word) + tails[tail]
            else:
                others.append(chunk)
        known.update(zip(others, self._whole(others)))

    def encode_all(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text (none for NULL), as unsigned 32-bit integers."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        missing = set().union(*split).difference(self.known)
        if len(self.known) + len(missing) > self.cache_size:
            self.known.clear()
            missing = set().union(*split)
        self._learn(missing)
        for chunks in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), dtype="<u4")


_ENCODERS: dict[int, WordEncoder] = {}


def token_blocks(docs: DataFrame, definition: str, vocabulary_size: int, end_id: int) -> DataFrame:
    """The corpus of ``docs`` (doc_id, text) as blocks, each document's ids followed by ``end_id``.

    Documents are encoded where they are read, once; only their ids are dealt out to
    shards, which are ranges of doc_id, and ordered.  Rows that share a doc_id are
    ordered by their ids; a NULL doc_id comes first.
    """
    spark, width = docs.sparkSession, id_width(vocabulary_size)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = docs.select(F.col("doc_id").cast("double").alias("doc_id"))
    limits = np.array(known.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards))
    shared = spark.sparkContext.broadcast(definition)
    key = hash(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _ENCODERS:
            _ENCODERS[key] = WordEncoder(shared.value)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            at = 0
            for part in groups(batch.column(1).to_pylist()):
                ids = [np.concatenate([x, end]) for x in _ENCODERS[key].encode_all(part)]
                doc_ids = batch.column(0).slice(at, len(part))
                places = np.array([float("-inf") if i is None else i for i in doc_ids.to_pylist()], np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.searchsorted(limits, places).astype(np.int32)), doc_ids, pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([pack(x, width) for x in ids], pa.binary())], ["shard", "doc_id", "n", "packed"])
                at += len(part)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, held = None, 0, []

        def full() -> pa.RecordBatch:
            ids = np.concatenate([unpack(p, width, 0, n) for _, n, p in held])
            row = {"shard": shard, "block": block, "width": width, "doc_ids": [d for d, _, _ in held],
                   "ends": np.cumsum([n for _, n, _ in held]).tolist(), "packed": pack(ids, width)}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCKS)

        size = 0
        for batch in batches:
            for of, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if of != shard:
                    if held:
                        yield full()
                    shard, block, held, size = of, 0, [], 0
                held.append(row)
                size += row[1]
                if size >= BLOCK_TOKENS:
                    yield full()
                    block, held, size = block + 1, [], 0
        if held:
            yield full()

    encoded = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "shard int, doc_id long, n long, packed binary")
    ordered = encoded.repartition(shards, "shard").sortWithinPartitions("shard", "doc_id", "packed")
    return ordered.mapInArrow(
        blocks, "shard int, block int, width int, doc_ids array<long>, ends array<long>, packed binary")


def read_documents(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document of a block table.

    ``start`` counts the ids of all documents before it; the checksum covers the
    document's ids as little-endian unsigned 32-bit integers.  An empty table
    gives no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, starts = unpack(row["packed"], row["width"], 0, row["ends"][-1]), [0, *row["ends"][:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[c]] * len(starts), t) for c, t in (("shard", pa.int32()), ("before", pa.int64()))]
                    + [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                       pa.array(np.subtract(row["ends"], starts), pa.int64()),
                       pa.array([crc32(ids[a:b].tobytes()) for a, b in zip(starts, row["ends"])], pa.int64())],
                    ["shard", "before", "doc_id", "at", "n_tokens", "ids_crc32"])

    size = F.element_at("ends", -1)
    in_shard = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("shard", "block", size.alias("size"))
    # One row per shard, so the running total over shards is a small task.
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("shard_size")).select(
        "shard", F.coalesce(F.sum("shard_size").over(
            Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("shard_start"))
    placed = sizes.withColumn("before", F.coalesce(F.sum("size").over(in_shard), F.lit(0))).select("shard", "block", "before")
    placed = broadcast_if_small(stored(blocks.sparkSession, placed, "block-places"))
    documents = blocks.join(placed, ["shard", "block"]).select("shard", "block", "width", "doc_ids", "ends", "packed", "before").mapInArrow(
        read, "shard int, before long, doc_id long, at long, n_tokens long, ids_crc32 long")
    return documents.join(broadcast_if_small(stored(blocks.sparkSession, shards, "shard-places")), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def write_and_read(spark: SparkSession, docs: DataFrame, definition: str, vocabulary_size: int,
                   end_id: int) -> DataFrame:
    """Write the corpus of ``docs`` as token-id files in the shared work folder and describe what they hold."""
    return read_documents(stored(spark, token_blocks(docs, definition, vocabulary_size, end_id), "token-blocks"))
