"""A hierarchical Pitman-Yor language model of words after words.

Every word is a customer of the restaurant of its context, the word before it;
the tables opened there are the customers of one parent restaurant that all
contexts share, whose new tables are filled evenly from the vocabulary and one
unknown word.  Seatings are drawn by Gibbs sampling and the predictive
probabilities of several seatings are averaged.

A context is known by CONTEXTS hash values, so rare words share restaurants with
others.  Everything about one word sits in one bucket of words, and all that
buckets must know of each other are the totals of each restaurant: a sweep reads
the buckets where they lie and gathers CONTEXTS + 1 pairs of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wxlake.llm.tables import groups, stored

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
END = b""  # closes every text, and is the context of the next one's first word; no word is empty
CONTEXTS = 1 << 16
BLOCK_CHARS = 16_000_000


@dataclass(frozen=True)
class Totals:
    """Customers and tables of each context's restaurant and, last, of the parent."""

    customers: np.ndarray
    tables: np.ndarray


@dataclass(frozen=True)
class Model:
    """Parameters of all restaurants, and their totals in each seating so far."""

    discount: float
    concentration: float
    history: tuple[Totals, ...] = ()

    @property
    def even_share(self) -> float:
        """Chance of each word, or of the unknown one, at a new table of the parent."""
        return 1 / (1 + int(self.history[0].tables[-1]))

    def new_table(self, totals: Totals, restaurant: np.ndarray | int) -> np.ndarray:
        return self.concentration + self.discount * totals.tables[restaurant]

    def parent_share(self, customers: np.ndarray, tables: np.ndarray, totals: Totals) -> np.ndarray:
        """Predictive probability of words in the parent restaurant."""
        own = customers - self.discount * tables + self.new_table(totals, -1) * self.even_share
        return own / (self.concentration + totals.customers[-1])


def seat(customers: np.ndarray, strength: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by the customers of each dish, seated one after another.

    ``strength`` is the weight of a new table.  From the 33rd customer on, growing
    groups are seated at once, over which the chance of a new table hardly moves.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    at, left = 1, np.flatnonzero(customers > 1)
    while len(left):
        group = np.minimum(max(1, at // 32), customers[left] - at)
        chance = strength[left] / (strength[left] + at - discount * tables[left])
        tables[left] += rng.binomial(group, np.clip(chance, 0, 1))
        at += max(1, at // 32)
        left = left[customers[left] > at]
    return tables


def seatings(model: Model, word: np.ndarray, context: np.ndarray, n: np.ndarray, seed: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(tables, parent's customers, parent's tables) of a bucket for each seating in turn.

    The first has one table for each word of a context.  Every other is drawn given
    the totals of the one before, so it comes out the same whenever it is repeated.
    """
    rng = np.random.default_rng(seed)
    tables = np.minimum(n, 1)
    customers = np.bincount(word, tables).astype(np.int64)
    parent = np.minimum(customers, 1)
    yield tables, customers, parent
    for totals in model.history:
        share = model.parent_share(customers, parent, totals)
        tables = seat(n, model.new_table(totals, context) * share[word], model.discount, rng)
        customers = np.bincount(word, tables).astype(np.int64)
        parent = seat(customers, np.full(len(customers), model.new_table(totals, -1) * model.even_share), model.discount, rng)
        yield tables, customers, parent


def _packed(numbers: np.ndarray) -> bytes:
    """``numbers``, compressed by the places of their bytes, of which the upper ones hardly vary."""
    return compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches, of which only one at a time is turned into Python objects."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _encoded_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Texts as numbers into the words of their block, which are given as hashes."""
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())),
                        ("words", pa.binary()), ("tokens", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in groups(batch.column(2).to_pylist(), BLOCK_CHARS):
                ids, held = (batch.column(c).slice(at, len(part)).to_pylist() for c in (0, 1))
                at += len(part)
                number: dict[bytes, int] = {END: 0}
                texts = [np.array([number.setdefault(w, len(number)) for w in (t or "").encode(
                    "utf-8", "surrogatepass").translate(_LOWER).split()] + [0], dtype="<u4") for t in part]
                words = np.fromiter(map(xxh64_intdigest, number), "<u8", len(number))
                yield pa.RecordBatch.from_pylist([{
                    "doc_ids": ids, "held": held, "sizes": [len(t) for t in texts], "words": words.tobytes(),
                    "tokens": _packed(np.concatenate(texts))}], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), held_out.alias("held"), F.col("text").cast("string")).mapInArrow(
        run, "doc_ids array<long>, held array<boolean>, sizes array<long>, words binary, tokens binary")


def _block_pairs(words: bytes, tokens: bytes) -> tuple[np.ndarray, ...]:
    """(hashes of a block's words in order, word and context of its distinct pairs, each token's word, each token's pair)."""
    hashes, numbers = np.frombuffer(words, "<u8"), _unpacked(tokens)
    order = np.argsort(hashes)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    context = (hashes % CONTEXTS).astype(np.int64)
    word = rank[numbers]
    pairs, pair = np.unique(word * CONTEXTS + context[np.append(0, numbers[:-1])], return_inverse=True)
    return hashes[order], pairs // CONTEXTS, pairs % CONTEXTS, word, pair


def _dealt_pairs(blocks: DataFrame, buckets: int) -> DataFrame:
    """Each block's words, their contexts and training counts, cut into ``buckets`` ranges of word hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            hashes, word, context, _, pair = _block_pairs(row["words"], row["tokens"])
            n = np.bincount(pair[np.repeat(~np.array(row["held"], bool), row["sizes"])], minlength=len(word))
            each = np.bincount(word, minlength=len(hashes))
            bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            ends = np.searchsorted(bucket, np.arange(buckets + 1))
            cuts = np.searchsorted(word, ends)
            for b in np.flatnonzero(np.diff(ends)).tolist():
                of_words, of_pairs = slice(ends[b], ends[b + 1]), slice(cuts[b], cuts[b + 1])
                values = (row["block"], b, hashes[of_words].tobytes(), each[of_words].astype("<u4").tobytes(),
                          context[of_pairs].astype("<u2").tobytes(), _packed(n[of_pairs]))
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["block", "bucket", "words", "each", "contexts", "n"])

    return blocks.select("block", "held", "sizes", "words", "tokens").mapInArrow(
        run, "block long, bucket long, words binary, each binary, contexts binary, n binary")


def _merged(table: pa.Table) -> tuple[np.ndarray, ...]:
    """(word, context, training count) of a bucket's distinct pairs; the word of each row's words and the pair of each row's pairs."""
    def column(name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    n = np.concatenate([_unpacked(x) for x in table.column("n").to_pylist()])
    _, word = np.unique(column("words", "<u8"), return_inverse=True)
    pairs, pair = np.unique(np.repeat(word, column("each", "<u4")) * CONTEXTS + column("contexts", "<u2"), return_inverse=True)
    return pairs // CONTEXTS, pairs % CONTEXTS, np.bincount(pair, n).astype(np.int64), word, pair


def _restaurants(dealt: DataFrame) -> DataFrame:
    """One row per bucket with the pairs of all training texts."""
    def run(table: pa.Table) -> pa.Table:
        word, context, n, _, _ = _merged(table.sort_by("block"))
        known = n > 0
        _, each = np.unique(word[known], return_counts=True)
        return pa.table({"bucket": table.column("bucket").slice(0, 1), "each": [each.astype("<u4").tobytes()],
                         "contexts": [context[known].astype("<u2").tobytes()], "n": [n[known].astype("<i8").tobytes()]})

    return dealt.groupBy("bucket").applyInArrow(run, "bucket long, each binary, contexts binary, n binary")


def _next_totals(restaurants: DataFrame, model: Model) -> Totals:
    """Seat everybody once more and add up all restaurants: at most CONTEXTS + 1 rows."""
    shared = restaurants.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, CONTEXTS + 1), np.int64)
        for row in _rows(batches):
            each, context, n = (np.frombuffer(row[c], k) for c, k in (("each", "<u4"), ("contexts", "<u2"), ("n", "<i8")))
            for tables, customers, parent in seatings(shared.value, np.repeat(np.arange(len(each)), each), context, n, row["bucket"]):
                pass
            sums[0, :-1] += np.bincount(context, n, CONTEXTS).astype(np.int64)
            sums[1, :-1] += np.bincount(context, tables, CONTEXTS).astype(np.int64)
            sums[:, -1] += customers.sum(), parent.sum()
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[0, used]), pa.array(sums[1, used])], ["at", "customers", "tables"])

    found = restaurants.mapInArrow(run, "at long, customers long, tables long").groupBy("at").agg(
        F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).toPandas()
    totals = np.zeros((2, CONTEXTS + 1), np.int64)
    totals[:, found["at"].to_numpy(np.int64)] = found[["customers", "tables"]].to_numpy(np.int64).T
    return Totals(*totals)


def predictive(model: Model, word: np.ndarray, context: np.ndarray, n: np.ndarray, seed: int, burn_in: int) -> np.ndarray:
    """Probability of each pair's word after its context, averaged over the seatings after ``burn_in``; ``n`` may be 0."""
    known, words = n > 0, int(word.max(initial=-1)) + 1
    names, numbered = np.unique(word[known], return_inverse=True)
    total = np.zeros(len(n))
    for k, (tables, customers, parent) in enumerate(seatings(model, numbered, context[known], n[known], seed)):
        if burn_in <= k < len(model.history):
            totals = model.history[k]
            at_tables, (eaters, taken) = np.zeros(len(n)), np.zeros((2, words))
            at_tables[known], eaters[names], taken[names] = tables, customers, parent
            share = model.parent_share(eaters, taken, totals)[word]
            total += (n - model.discount * at_tables + model.new_table(totals, context) * share) / (
                model.concentration + totals.customers[context])
        if k == len(model.history) - 1:
            break
    return total / (len(model.history) - burn_in)


def score_texts(spark: SparkSession, docs: DataFrame, held_out: Column, discount: float = 0.75,
                concentration: float = 1.0, sweeps: int = 3, burn_in: int = 2) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): log10 probability by the model and by smoothed word frequencies.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score.  The model learns from every row that is not ``held_out``.  Tokens are
    the words between blanks, A-Z lower-cased, and one end per text; a NULL text
    has the end only.  All words without training count as one unknown word, for
    the model as for the frequencies; without training texts every word is that.
    The seatings from ``burn_in`` (counted from the first, unsampled one) to
    ``sweeps`` are averaged.  Words are told apart by 64-bit hashes.
    """
    blocks = stored(spark, _encoded_blocks(docs, held_out).withColumn("block", F.monotonically_increasing_id()), "word-blocks")
    # A few buckets for each task, so that tasks come out even.
    dealt = _dealt_pairs(blocks, 3 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    restaurants = stored(spark, _restaurants(dealt), "restaurants")
    model = Model(discount, concentration)
    for _ in range(sweeps + 1):
        model = Model(discount, concentration, (*model.history, _next_totals(restaurants, model)))
    shared = spark.sparkContext.broadcast(model)
    train_tokens, distinct = int(model.history[0].customers[:-1].sum()), int(model.history[0].tables[-1])

    def rate(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        word, context, n, row_words, row_pairs = _merged(table)
        chance = np.log10(predictive(shared.value, word, context, n, table.column("bucket")[0].as_py(), burn_in)).astype("<f4")[row_pairs]
        seen = np.bincount(word, n).astype("<i8")[row_words]
        ends = [np.cumsum([0, *(len(x) // size for x in table.column(c).to_pylist())]) for c, size in (("words", 8), ("contexts", 2))]
        parts = [[v[a:b].tobytes() for a, b in zip(e, e[1:])] for v, e in zip((seen, chance), ends)]
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "seen": parts[0], "chance": parts[1]})

    def add_up(block: pa.Table, rated: pa.Table) -> pa.Table:
        row, rated = block.to_pylist()[0], rated.sort_by("bucket")
        _, _, _, word, pair = _block_pairs(row["words"], row["tokens"])
        seen, chance = (np.frombuffer(b"".join(rated.column(c).to_pylist()), kind) for c, kind in (("seen", "<i8"), ("chance", "<f4")))
        base = np.log10((seen + 1) / (train_tokens + distinct + 1))
        starts = np.cumsum(row["sizes"]) - row["sizes"]
        known, by_base, by_model = (np.add.reduceat(v, starts, dtype=kind) for v, kind in (
            ((seen > 0)[word], np.int64), (base[word], np.float64), (chance[pair], np.float64)))
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held"], pa.bool_()),
                         "n_tokens": row["sizes"], "n_known": known, "base_score": by_base, "score": by_model})

    rated = dealt.groupBy("bucket").applyInArrow(rate, "block long, bucket long, seen binary, chance binary")
    return blocks.groupBy("block").cogroup(rated.groupBy("block")).applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
