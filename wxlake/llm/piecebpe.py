"""SentencePiece BPE that keeps offsets.

A text is first normalised by the longest match in the model's compiled character
map.  Each normalised character remembers the byte of the text it came from, so
every piece, also one of a character that the map has replaced, is projected back
to the bytes it stands for.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain, repeat
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"  # How pieces write a space.
CACHE_SIZE = 1_000_000
LONG = 100  # Characters from which a segment is merged by way of a heap.
NEVER = float("-inf")
codecs.register_error("one-mark-a-byte", lambda e: ("�" * (e.end - e.start), e.end))


class CharacterMap:
    """A compiled map of character sequences: a double-array trie over their bytes, then the replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[str, int] | None:
        """Replacement and length in bytes of the longest sequence of the map that ``data`` holds at ``at``."""
        def below(unit: int) -> int:
            return unit >> 10 << ((unit & 512) >> 6)

        units, found = self.units, None
        node = below(units[0])
        for end in range(at, len(data)):
            node ^= data[end]
            unit = units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= below(unit)
            if unit & 256:
                found = units[node] & 0x7FFFFFFF, end + 1 - at
        if found is None:
            return None
        start, size = found
        return self.replacements[start:self.replacements.index(0, start)].decode(), size


class PieceBpe:
    """Encodes, with byte spans, and decodes as a SentencePiece BPE model with byte fallback does."""

    def __init__(self, content: bytes):
        model = model_format.ModelProto.FromString(content)
        kinds, spec = model_format.ModelProto.SentencePiece, model.normalizer_spec
        if model.trainer_spec.model_type != model_format.TrainerSpec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        plain = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.ids = plain
        self.scores = {p: model.pieces[i].score for p, i in plain.items()}
        self.byte_ids = [0] * 256
        self.contents = [b""] * len(model.pieces)
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:-1], 16)] = i
                self.contents[i] = bytes([int(p.piece[3:-1], 16)])
            elif p.type == kinds.NORMAL:
                self.contents[i] = p.piece.replace(SPACE, " ").encode()
            elif p.type == kinds.UNKNOWN:
                self.contents[i] = model.trainer_spec.unk_surface.encode()
        # Characters a piece stands for, and which pieces are bytes, or bytes within a character.
        self.lengths = np.array([len(p.piece) for p in model.pieces], np.int64)
        self.follows, self.is_byte = np.zeros(len(self.lengths) + 1, bool), np.zeros(len(self.lengths), bool)
        self.follows[self.byte_ids[0x80:0xC0]], self.is_byte[self.byte_ids] = True, True
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        # Where no piece has a space after another character, words are merged independently of each other.
        apart = all(SPACE not in p.lstrip(SPACE) for p in plain)
        self.split = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s:.+)").findall
        self.known: dict[str, tuple[int, ...]] = {}

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The text that is cut into pieces, and the byte of ``text`` where each of its characters, and its end, begins."""
        if self.map is None and not self.squeeze:
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            widths = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
            front = 1 if self.prefix and text else 0
            return SPACE * front + text.replace(" ", SPACE), np.concatenate([np.zeros(front + 1, np.int64), np.cumsum(widths)])
        data, at, made, origins = text.encode("utf-8", "surrogatepass"), 0, [], []
        lead = self.squeeze
        while at < len(data):
            new, size = self.map and self.map.longest(data, at) or self._character(data, at)
            if lead and new != " ":
                lead = False
                origins.extend([at] * self.prefix)
                made.extend([SPACE] * self.prefix)
            if not lead:
                if not origins and self.prefix:
                    made.append(SPACE)
                    origins.append(at)
                after_space = self.squeeze and (len(made) == self.prefix or made[-1] == " ")
                new = new.lstrip(" ") if after_space else new
                made.extend(new)
                origins.extend([at] * len(new))
            at += size
        while self.squeeze and made and made[-1] in (" ", SPACE):
            made.pop()
            at = origins.pop()
        return "".join(made).replace(" ", SPACE), np.array([*origins, at], np.int64)

    @staticmethod
    def _character(data: bytes, at: int) -> tuple[str, int]:
        size = 1 + (data[at] > 0xBF) + (data[at] > 0xDF) + (data[at] > 0xEF)
        return data[at:at + size].decode("utf-8", "surrogatepass"), size

    def _merged(self, segment: str) -> list[str]:
        """Merge the neighbours with the highest score, the first of several, until none are a piece together."""
        scores, parts = self.scores.get, list(segment)
        pairs = list(map(scores, map(add, parts, parts[1:]), repeat(NEVER)))
        while pairs and (best := max(pairs)) > NEVER:
            at = pairs.index(best)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at:
                pairs[at - 1] = scores(parts[at - 1] + parts[at], NEVER)
            if at < len(pairs):
                pairs[at] = scores(parts[at] + parts[at + 1], NEVER)
        return parts

    def _merged_long(self, segment: str) -> Iterator[str]:
        """The same for long segments, with the pairs in a heap."""
        parts, scores, heap = list(segment), self.scores.get, []
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                score = scores(parts[left] + parts[right])
                if score is not None:
                    heappush(heap, (-score, left, right, len(parts[left]) + len(parts[right])))

        for right in range(1, len(parts)):
            offer(right - 1, right)
        while heap:
            _, left, right, size = heappop(heap)
            if parts[left] and parts[right] and len(parts[left]) + len(parts[right]) == size:
                parts[left] += parts[right]
                parts[right] = ""
                after[left] = after[right]
                if after[right] < len(parts):
                    before[after[right]] = left
                offer(before[left], left)
                offer(left, after[left])
        return filter(None, parts)

    def _learn(self, segment: str) -> None:
        """Keep the ids of a segment's pieces."""
        parts = list(self._merged(segment) if len(segment) < LONG else self._merged_long(segment))
        ids = tuple(map(self.ids.get, parts))
        if None in ids:
            ids = tuple(chain.from_iterable(
                [i] if i is not None else [self.byte_ids[b] for b in p.encode("utf-8", "surrogatepass")] for i, p in zip(ids, parts)))
        self.known[segment] = ids

    def _sizes(self, ids: list[int]) -> np.ndarray:
        """How many characters each piece stands for: of a character written in bytes, its last byte counts."""
        at = np.array(ids, np.int64)
        sizes, single = self.lengths[at], self.is_byte[at]
        if single.any():
            sizes[single] = ~self.follows[np.append(at[1:], -1)][single]
        return sizes

    def encode(self, text: str | None) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Ids of the pieces of a whole text, and where the bytes of each begin and end in it.  NULL has none.

        A character outside the vocabulary becomes one piece a byte; the last of them gets its span.
        """
        normal, origins = self.normalize(text or "")
        segments = self.split(normal)
        missing = set(segments).difference(self.known)
        if missing:
            if len(self.known) + len(missing) > CACHE_SIZE:
                self.known.clear()
                missing = set(segments)
            for segment in missing:
                self._learn(segment)
        ids = list(chain.from_iterable(map(self.known.__getitem__, segments)))
        sizes = self._sizes(ids)
        ends = np.cumsum(sizes)
        return ids, origins[ends - sizes], origins[ends]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts before a text; a broken byte becomes U+FFFD."""
        data = b"".join(map(self.contents.__getitem__, ids))
        return data[self.prefix and data[:1] == b" ":].decode("utf-8", "one-mark-a-byte")


_CODECS: dict[bytes, PieceBpe] = {}


class PieceFile:
    """A model file as Spark tasks use it: broadcast once, parsed once per Python worker."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            content = file.read()
        self._content, self._key = spark.sparkContext.broadcast(content), sha256(content).digest()

    def __getstate__(self):
        return {"_content": self._content, "_key": self._key}

    def codec(self) -> PieceBpe:
        if self._key not in _CODECS:
            _CODECS[self._key] = PieceBpe(self._content.value)
        return _CODECS[self._key]


def encode_with_spans(docs: DataFrame, tokenizer: PieceFile, name: str = "pieces") -> DataFrame:
    """``docs`` with the pieces of each whole ``text`` in the new column ``name``: id, start and end (bytes of the text).

    NULL and empty texts have no pieces.  A column that is already called ``name`` is an error.
    """
    if name.lower() in map(str.lower, docs.columns):
        raise ValueError(f"there already is a column {name}")

    @F.pandas_udf("array<struct<id: int, start: int, end: int>>")
    def pieces(texts: pd.Series) -> pd.Series:
        encode = tokenizer.codec().encode
        return pd.Series([[{"id": i, "start": a, "end": b} for i, a, b in zip(ids, starts.tolist(), ends.tolist())]
                          for ids, starts, ends in map(encode, texts)])

    return docs.withColumn(name, pieces(F.col("text").cast("string")))


def piece_digests(docs: DataFrame, tokenizer: PieceFile) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_tokens and SHA-256 digests of ids, spans and decoded text.

    Encoding and decoding share one pass, so ids never cross back to the JVM.  ids_sha256 covers the decimal ids
    joined by commas, spans_sha256 all starts, then all ends as little-endian 64-bit integers.  A NULL text counts as
    empty; repeated rows give repeated results; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer.codec()
        decimal = [str(i) for i in range(len(codec.contents))]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids, starts, ends = codec.encode(text.as_py())
                rows.append((len(ids), sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                             sha256(codec.decode(ids).encode()).hexdigest(), sha256(starts.tobytes() + ends.tobytes()).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), *[pa.array(c, pa.string()) for c in columns[1:]]],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string")
