"""Phrase collocations by prefix-free parsing.

Every text is parsed into chunks that begin and end with a trigger, a window of
words whose hash is divisible by a modulus, so equal passages give equal chunks
wherever they stand.  Neighbouring chunks share one window.  The distinct chunks
form a dictionary with their frequencies, and phrases are counted inside the
dictionary alone, each weighted by its chunk's frequency and by the chunk in
which it starts before the closing window.

Long phrases are counted level by level: a phrase can only be frequent if the
two phrases one word shorter inside it are.  What is known of shorter ones
is kept in bitmaps of a fixed size, which may let too many phrases through to the
exact count but never hold one back.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.llm.tables import stored

BREAK = b"\n"
# A-Z to lower case, tabs to spaces and every mark that ends a piece to a line feed.
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t" + b".,;:!?\n\x0b\x0c\r",
                        string.ascii_lowercase.encode() + b" " + BREAK * 10)
TRIGGER_EVERY = 64  # Mean distance of triggers in words.
FILTER_BITS = 26
MIX = np.uint64(0x9E3779B97F4A7C15)
HASHES_AT_ONCE = 2_000_000
PHRASES_AT_ONCE = 200_000
TOP_SHARES = 64


def _hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, tokens), np.uint64, len(tokens))


def _extended(hashes: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the phrases of ``n`` words from those one word shorter; as many as fit."""
    return (hashes[:len(words) - n + 1] ^ words[n - 1:]) * MIX


def parse_chunks(text: str | None, window: int, every: int = TRIGGER_EVERY) -> Iterator[bytes]:
    """The chunks of one text: words and breaks between pieces, separated by single spaces.

    Each chunk ends with the ``window`` tokens that begin the next one; the text itself is closed by
    that many breaks.  A text without words has no chunks.
    """
    pieces = (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split(BREAK)
    plain = b" \n ".join([b" ".join(words) for words in map(bytes.split, pieces) if words])
    if not plain:
        return
    tokens = plain.split(b" ") + [BREAK] * window
    words = _hashes(tokens)
    at = np.zeros(len(tokens), np.uint64)
    for n in range(1, window + 1):
        at = _extended(at, words, n)
    end = len(tokens) - window
    triggers = np.flatnonzero((at[:end] >> np.uint64(20)) % np.uint64(every) == 0).tolist()
    start = 0
    for stop in [*triggers, end]:
        if stop > start:
            yield b" ".join(tokens[start:stop + window])
            start = stop


def chunk_dictionary(docs: DataFrame, max_words: int) -> DataFrame:
    """Distinct chunks of all texts by language, with their frequencies: (lang, chunk, times)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, chunks = [], []
            for lang, text in zip(*[c.to_pylist() for c in batch.columns]):
                found = list(parse_chunks(text, max_words - 1))
                chunks += found
                langs += [lang] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(chunks, pa.binary())], ["lang", "chunk"])

    named = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    return named.mapInArrow(run, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count("*").alias("times"))


class _Passage:
    """The tokens of several dictionary chunks, one after the other, with what is needed to find phrases in them."""

    def __init__(self, batch: pa.RecordBatch, max_words: int, filters: list[np.ndarray]):
        self.langs, chunks, times = (c.to_pylist() for c in batch.columns)
        split = [c.split(b" ") for c in chunks]
        self.tokens = [t for chunk in split for t in chunk]
        sizes = np.array([len(c) for c in split], np.int64)
        self.chunk = np.repeat(np.arange(len(split)), sizes)
        self.times = np.array(times, np.int64)[self.chunk]
        ends = np.cumsum(sizes)
        owned = np.arange(len(self.tokens)) < (ends - (max_words - 1))[self.chunk]
        words = _hashes(self.tokens)
        breaks = [i for i in np.flatnonzero(words == crc32(BREAK)).tolist() if self.tokens[i] == BREAK]
        edges = np.array([*breaks, len(self.tokens)], np.int64)
        places = np.arange(len(self.tokens))
        self.room = np.where(owned, edges[np.searchsorted(edges, places)] - places, 0)
        #: Per length: places where a phrase of it may be frequent, and the phrases' hashes.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        hashes = np.array([crc32(x.encode("utf-8", "surrogatepass")) for x in self.langs], np.uint64)[self.chunk]
        likely = np.ones(len(self.tokens) + 1, bool)
        for n in range(1, min(len(filters) + 1, max_words) + 1):
            if len(words) < n:
                break
            hashes = _extended(hashes, words, n)
            possible = likely[:len(hashes)] & likely[1:len(hashes) + 1]
            if n <= len(filters):
                slots = hashes >> np.uint64(64 - FILTER_BITS)
                bits = filters[n - 1][slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)
                possible &= (bits & 1).astype(bool)
            likely = np.append(possible, False)
            self.levels.append((np.flatnonzero(possible & (self.room[:len(hashes)] >= n)), hashes))


def _hash_counts(dictionary: DataFrame, max_words: int, filters) -> DataFrame:
    """(hash, times) of the phrases one word longer than the known filters reach, summed over some chunks each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, held = [], [], 0

        def summed():
            hashes, weights = np.concatenate(keys), np.concatenate(times)
            order = np.argsort(hashes)
            hashes = hashes[order]
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            return pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(np.add.reduceat(weights[order], first))],
                                              ["hash", "times"])

        for batch in batches:
            passage = _Passage(batch, max_words, filters.value)
            if len(passage.levels) > len(filters.value):
                places, hashes = passage.levels[-1]
                keys.append(hashes[places])
                times.append(passage.times[places])
                held += len(places)
            if held > HASHES_AT_ONCE:
                yield summed()
                keys, times, held = [], [], 0
        if held:
            yield summed()

    return dictionary.mapInArrow(run, "hash long, times long").groupBy("hash").agg(F.sum("times").alias("times"))


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of 2**FILTER_BITS bits, with those set that the hashes' first bits name."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    found = np.zeros(2 ** FILTER_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        found[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def frequent_phrases(spark: SparkSession, docs: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """(lang, words, phrase, times) of every phrase of up to ``max_words`` words that occurs ``min_count`` times or more.

    A row with no words and an empty phrase counts all words of a language.
    """
    dictionary = stored(spark, chunk_dictionary(docs, max_words), "chunk-dictionary")
    filters = spark.sparkContext.broadcast([])
    for _ in range(1, max_words):
        likely = _hash_counts(dictionary, max_words, filters).where(F.col("times") >= min_count)
        filters = spark.sparkContext.broadcast([*filters.value, _filter(likely)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Phrase, line feed and language in one key, and keys in order, take a third less room in a compressed shuffle.
        counts: dict[bytes, int] = {}

        def rows():
            keys = sorted(counts)
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(map(counts.get, keys), pa.int64())], ["key", "times"])

        for batch in batches:
            passage = _Passage(batch, max_words, filters.value)
            tokens, langs = passage.tokens, [BREAK + x.encode("utf-8", "surrogatepass") for x in passage.langs]
            for n, (places, _) in enumerate(passage.levels, 1):
                for place, chunk, times in zip(places.tolist(), passage.chunk[places].tolist(), passage.times[places].tolist()):
                    key = b" ".join(tokens[place:place + n]) + langs[chunk]
                    counts[key] = counts.get(key, 0) + times
            every = np.bincount(passage.chunk, passage.times * (passage.room > 0)).astype(np.int64)
            for lang, times in zip(langs, every.tolist()):
                counts[lang] = counts.get(lang, 0) + times
            if len(counts) > PHRASES_AT_ONCE:
                yield rows()
                counts.clear()
        if counts:
            yield rows()

    partly = dictionary.mapInArrow(run, "key binary, times long")
    phrase = F.substring_index(F.col("key").cast("string"), "\n", 1)
    return partly.groupBy("key").agg(F.sum("times").alias("times")).select(
        F.substr(F.col("key").cast("string"), F.length(phrase) + 2).alias("lang"),
        F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("words"), phrase.alias("phrase"), "times").where(
        (F.col("times") >= min_count) | (F.col("words") == 0))


def _phrase(words: str, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def cut_score() -> Column:
    """floor(1000 a n / (l r)) of the columns of these names, exactly, also where the products pass 64 bits."""
    return F.expr("(1000BD * cast(a as decimal(15,0)) * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")


def collocations(spark: SparkSession, docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000,
                 covered_percent: int = 100) -> DataFrame:
    """The phrases of 2 to ``max_words`` words that hold together best, per language of ``docs`` (text, lang).

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line breaks, and these into words at spaces and
    tabs.  Columns: lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (words of the
    language) and score, floor(1000 a n / (l r)), of the cut that scores lowest (the first of several).  A phrase is
    left out if it occurs fewer than ``min_count`` times, or if a longer one that contains it has at least
    ``covered_percent`` percent of its occurrences.  Ties are ordered by a, then by phrase.  NULL texts are empty, a NULL
    language counts as ``und``; repeated rows count each time, and other columns are ignored.
    """
    phrases = stored(spark, frequent_phrases(spark, docs, min_count, max_words), "frequent-phrases")
    split = phrases.where("words > 1").withColumn("split", F.split("phrase", " "))
    inner = split.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    longer = inner.groupBy("lang", _phrase("split", F.col("start"), F.col("size")).alias("phrase")).agg(F.max("times").alias("longer"))

    cuts = split.select("lang", "phrase", "times", "words", "split", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "times", "k", _phrase("split", 1, F.col("k")).alias("first"),
        _phrase("split", F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.where("words > 0").select("lang", F.col("phrase").alias(part), F.col("times").alias(name)), ["lang", part])
    totals = F.broadcast(phrases.where("words = 0").select("lang", F.col("times").alias("n")))
    scored = cuts.join(totals, "lang").withColumnRenamed("times", "a").withColumn("score", cut_score()).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r", "n")).alias("cut"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    # The best of each share of a language's phrases come first, so that no task has to order all of them.
    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(TOP_SHARES))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")
