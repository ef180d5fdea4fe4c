"""Byte-level BPE by prefix dynamic programming.

For every prefix of a piece of text there is exactly one token that can end the
prefix's BPE encoding.  ``PrefixEncoding`` stores it per prefix, so the encoding
of any prefix is read off backwards, appended bytes only extend the table, and
an edit re-encodes from the edited byte on.
"""

from __future__ import annotations

import base64
import posixpath
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.tables import groups

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """Encodes and decodes with a table of token bytes and their merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, cache_size: int = 1_000_000):
        self.ranks = ranks
        self.token_bytes = {i: b for b, i in ranks.items()}
        self.lengths = self._lengths_by_tail()
        self.split = regex.compile(pattern).findall
        self.cache_size = cache_size
        self.known: dict[str, tuple[int, ...]] = {}
        self.joins: dict[tuple[int, int], bool] = {}
        self.whole: dict[int, bool] = {}

    def _lengths_by_tail(self) -> dict[bytes, tuple[int, ...]]:
        """By their last three bytes, the lengths a token ending there can have, the likeliest first."""
        found: dict[bytes, set[int]] = {}
        for token in self.ranks:
            if len(token) > 2:
                found.setdefault(token[-3:], {1, 2}).add(len(token))
        return {tail: tuple(sorted(sizes, key=lambda n: abs(n - 3))) for tail, sizes in found.items()}

    def merged(self, data: bytes) -> list[int]:
        """Encoding by repeated merges of the lowest rank: the definition, for strings of at most two tokens."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            options = [self.ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:])]
            at = options.index(min(options))
            if options[at] == 1 << 40:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def stands(self, token: int) -> bool:
        """Whether merges build this token from its own bytes."""
        found = self.whole.get(token)
        if found is None:
            found = self.whole[token] = self.merged(self.token_bytes[token]) == [token]
        return found

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can come after ``left`` in an encoding."""
        found = self.joins.get((left, right))
        if found is None:
            if len(self.joins) > 4 * self.cache_size:
                self.joins.clear()
            data = self.token_bytes[left] + self.token_bytes[right]
            found = self.joins[left, right] = self.merged(data) == [left, right]
        return found

    def encode_all(self, texts: list[str | None]) -> Iterator[list[int]]:
        """Token ids of whole texts, each match of the split pattern encoded by itself; none for NULL.

        Pieces new to the cache are encoded in sorted order, each from the
        prefix it shares with the one before.
        """
        known = self.known
        split = [self.split(t or "") for t in texts]
        missing = set(chain.from_iterable(split)).difference(known)
        if missing:
            if len(known) + len(missing) > self.cache_size:
                known.clear()
                missing = set(chain.from_iterable(split))
            prefix = PrefixEncoding(self)
            for piece in sorted(missing):
                data = piece.encode("utf-8", "surrogatepass")
                token = self.ranks.get(data)
                if token is None:
                    prefix.set(data)
                    known[piece] = tuple(prefix.tokens())
                else:
                    known[piece] = (token,)
        for pieces in split:
            yield list(chain.from_iterable(map(known.__getitem__, pieces)))

    def encode(self, text: str | None) -> list[int]:
        return next(self.encode_all([text]))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


class PrefixEncoding:
    """A byte string with the last token of each prefix's encoding."""

    def __init__(self, bpe: ByteBpe, data: bytes = b""):
        self.bpe, self.data, self.last = bpe, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for earlier prefixes stays as it is."""
        bpe, last, start = self.bpe, self.last, len(self.data)
        data = self.data = self.data + more
        ranks, joins, lengths = bpe.ranks.get, bpe.joins.get, bpe.lengths.get
        for end in range(start + 1, len(data) + 1):
            for size in lengths(data[end - 3:end], (2, 1)) if end > 2 else (2, 1):
                begin = end - size
                if begin < 0:
                    continue
                token = ranks(data[begin:end])
                if token is None:
                    continue
                if not begin:
                    if bpe.stands(token):
                        break
                else:
                    left = last[begin - 1]
                    fits = joins((left, token))
                    if (bpe.stands(token) and bpe.follows(left, token)) if fits is None else fits:
                        break
            last.append(token)

    def set(self, data: bytes) -> None:
        """Change the string to ``data``, keeping the table up to the first byte that differs."""
        same, most = 0, min(len(data), len(self.data))
        while same < most and data[same] == self.data[same]:
            same += 1
        self.data = self.data[:same]
        del self.last[same:]
        self.append(data[same:])

    def tokens(self, end: int | None = None) -> list[int]:
        """The encoding of the first ``end`` bytes, of all by default."""
        at, found = len(self.data) if end is None else end, []
        while at:
            token = self.last[at - 1]
            found.append(token)
            at -= len(self.bpe.token_bytes[token])
        return found[::-1]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """A rank file's lines, ``<base64 of the bytes> <rank>``, as a table."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines() if line.strip())}


_CODECS: dict[tuple[int, str], ByteBpe] = {}


class BpeFile:
    """A rank file as Spark tasks use it: broadcast once, parsed once per Python worker."""

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as file:
            self._content = spark.sparkContext.broadcast(file.read())
        self._key = (hash((posixpath.basename(path), len(self._content.value))), pattern)

    def __getstate__(self):
        return {"_content": self._content, "_key": self._key}

    def codec(self) -> ByteBpe:
        if self._key not in _CODECS:
            _CODECS[self._key] = ByteBpe(parse_ranks(self._content.value), self._key[1])
        return _CODECS[self._key]


def encode_documents(docs: DataFrame, tokenizer: BpeFile, name: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole ``text`` in column ``name`` (array of int; empty for NULL)."""
    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        codec = tokenizer.codec()
        return pd.Series([ids for part in groups(list(texts)) for ids in codec.encode_all(part)])

    return docs.withColumn(name, ids(F.col("text").cast("string")))


def decode_documents(encoded: DataFrame, tokenizer: BpeFile, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes its token ids stand for in column ``name`` (NULL ids give no bytes)."""
    @F.pandas_udf("binary")
    def content(lists: pd.Series) -> pd.Series:
        codec = tokenizer.codec()
        return pd.Series([codec.decode([] if x is None else list(x)) for x in lists])

    return encoded.withColumn(name, content(F.col(ids)))


def encoding_digests(docs: DataFrame, tokenizer: BpeFile) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_tokens, and SHA-256 digests of its ids and of what they decode to.

    The ids are encoded and decoded in one pass, so neither crosses back to
    the JVM.  ids_sha256 covers the decimal ids joined by commas.  A NULL text
    counts as empty; repeated rows give repeated results.
    """
    from hashlib import sha256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer.codec()
        for batch in batches:
            sizes, id_digests, byte_digests = [], [], []
            for ids in chain.from_iterable(map(codec.encode_all, groups(batch.column(1).to_pylist()))):
                sizes.append(len(ids))
                id_digests.append(sha256(str(ids)[1:-1].replace(" ", "").encode()).hexdigest())
                byte_digests.append(sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(id_digests, pa.string()),
                 pa.array(byte_digests, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
