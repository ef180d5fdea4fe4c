"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word is the bag of its character n-grams (byte n-grams of the UTF-8 text,
with word boundaries), so misspelt and inflected forms share vectors with the
words seen in training.  A text is read in passages of a few words; a passage's
vector is the mean over its n-grams (over at least MIN_GRAMS, so that one odd
word alone weighs little), and a text is as toxic as its worst passage, however
long it is.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.tables import groups

SIZES = (3, 4, 5)
PASSAGE_WORDS = 12
MIN_GRAMS = 60
BUCKETS = 1 << 18
_SPACE = 32
# Bytes of words map to themselves, with A-Z lower-cased; all others to a space.
_FOLD = np.array([b if 0x30 <= b < 0x3A or 0x61 <= b < 0x7B or b >= 0x80 else b + 32 if 0x41 <= b < 0x5B else _SPACE
                  for b in range(256)], dtype=np.uint8)


@dataclass
class Bags:
    """N-gram buckets by start position and size; ``BUCKETS`` marks a position without that n-gram."""

    grams: np.ndarray
    passage_starts: np.ndarray
    passage_texts: np.ndarray


def bags(texts: Iterable[str | None]) -> Bags:
    """The n-grams of all passages of ``texts``; a text without words has no passage.

    A word repeated at once counts once, or a stutter of one harmless word
    would fill a passage with its n-grams.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    buffer = _FOLD[np.frombuffer(b" " + b" ".join(raw) + b" " * max(SIZES), dtype=np.uint8)]
    text_starts = np.cumsum([0] + [len(r) + 1 for r in raw])
    space = buffer == _SPACE
    words = np.flatnonzero(space[:-1] & ~space[1:])
    owner = np.searchsorted(text_starts, words, side="right") - 1
    first_word = np.searchsorted(words, text_starts[:-1])
    place = np.arange(len(words)) - first_word[owner]
    left = np.searchsorted(owner, owner, side="right") - np.arange(len(words))
    opens = (place == 0) | (place % PASSAGE_WORDS == 0) & (left >= PASSAGE_WORDS)
    n = len(buffer) - max(SIZES) + 1
    grams = np.full((len(SIZES), n), BUCKETS, dtype=np.int32)
    code = np.zeros(n, dtype=np.uint32)
    inside = np.ones(n, dtype=bool)
    for k in range(max(SIZES)):
        code = code * np.uint32(0x01000193) + buffer[k:n + k]
        if k >= 2:
            inside &= ~space[k - 1:n + k - 1]
        if k + 1 in SIZES:
            mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * k)
            row = grams[SIZES.index(k + 1)]
            row[inside] = (mixed >> np.uint32(32 - BUCKETS.bit_length() + 1))[inside]
    if len(words):
        word = np.add.reduceat(np.where(grams[0] < BUCKETS, grams[0] + 1, 0), words, dtype=np.int64)
        again = np.flatnonzero((word[1:] == word[:-1]) & (owner[1:] == owner[:-1])) + 1
        edge = np.zeros(n + 1, dtype=np.int8)
        edge[words[again]] += 1
        edge[np.append(words, n)[again + 1]] -= 1
        grams[:, np.cumsum(edge[:-1]) > 0] = BUCKETS
    return Bags(grams, words[opens], owner[opens])


@dataclass
class ToxicityModel:
    """The embeddings multiplied out with the softmax: one log-odds contribution per n-gram bucket."""

    odds: np.ndarray
    bias: float

    def passage_odds(self, bag: Bags) -> np.ndarray:
        if not len(bag.passage_starts):
            return np.zeros(0)
        total = self.odds[bag.grams].sum(axis=0, dtype=np.float64)
        count = (bag.grams < BUCKETS).sum(axis=0)
        return (np.add.reduceat(total, bag.passage_starts)
                / np.maximum(np.add.reduceat(count, bag.passage_starts), MIN_GRAMS)) + self.bias

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of toxicity, 0 to 1; a text without words gets the bias's."""
        odds = np.full(len(texts), self.bias)
        bag = bags(texts)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, bag.passage_texts, self.passage_odds(bag))
        odds = np.where(np.isfinite(worst), worst, odds)
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def evidence(bag: Bags, text_starts: np.ndarray, toxic: np.ndarray, doubt: float = 2.0) -> np.ndarray:
    """Per n-gram, how much likelier toxic texts are to hold it than clean ones, as log-odds that are hard to doubt.

    That is the log ratio of the shares of texts with the n-gram, brought closer to 0
    by ``doubt`` standard errors.  n-grams of a single text say nothing about others: NaN.
    """
    held = np.zeros((2, BUCKETS + 1))
    for start, end, label in zip(text_starts, np.append(text_starts[1:], bag.grams.shape[1]), toxic):
        held[int(label), np.unique(bag.grams[:, start:end])] += 1
    texts = np.bincount(toxic.astype(int), minlength=2)
    ratio = np.log((held[1] + 0.5) / (texts[1] + 1)) - np.log((held[0] + 0.5) / (texts[0] + 1))
    error = np.sqrt(1 / (held[1] + 0.5) + 1 / (held[0] + 0.5))
    found = np.sign(ratio) * np.maximum(np.abs(ratio) - doubt * error, 0)
    found[(held.sum(axis=0) < 2) | (np.arange(BUCKETS + 1) == BUCKETS)] = np.nan
    return found


def train(texts: list[str | None], toxic: np.ndarray, share: float | None = None, dims: int = 8, rounds: int = 20,
          rate: float = 0.5, start: float = 15.0, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax together by adaptive gradient steps.

    Embeddings start from ``start`` times the evidence for their n-gram, so that few
    labels suffice; n-grams met in one text only keep none, or a text's own words would
    be learnt by heart.  Each round reads the passage of each text that now looks
    most toxic: in a toxic text that is where the insult is, in a clean one the
    passage most in need of correction.  The bias is fixed to the odds of ``share``,
    the part of all labelled texts that is toxic (by default that of the sample),
    so a passage that says nothing gets that probability.
    """
    share = float(np.clip(share if share is not None else np.mean(toxic) if len(texts) else 0.5, 0.001, 0.999))
    bias = np.array([0.0, np.log(share / (1 - share))])
    rng = np.random.default_rng(seed)
    bag = bags(texts)
    order, starts = np.unique(bag.passage_texts, return_index=True)
    label = np.asarray(toxic, dtype=np.float64)[order]
    if not len(order) or label.min() == label.max():
        return ToxicityModel(np.zeros(BUCKETS + 1, np.float32), float(bias[1]))
    counts = np.diff(np.append(starts, len(bag.passage_starts)))
    ends = np.append(bag.passage_starts[1:], bag.grams.shape[1])
    known = evidence(bag, bag.passage_starts[starts], label)
    weights = rng.normal(0, 0.1, (dims, 2))
    weights[0] = -0.5, 0.5
    vectors = rng.normal(0, 0.01, (BUCKETS + 1, dims)).astype(np.float32)
    vectors[:, 0] += start * np.nan_to_num(known)
    vectors[np.isnan(known)] = 0
    seen_v, seen_w = np.full(vectors.shape, 1e-5, np.float32), np.full(weights.shape, 1e-8)
    for _ in range(rounds):
        collapsed = ToxicityModel((vectors @ (weights[:, 1] - weights[:, 0])).astype(np.float32), 0.0)
        odds = collapsed.passage_odds(bag)
        hits = np.flatnonzero(odds == np.repeat(np.maximum.reduceat(odds, starts), counts))
        chosen = hits[np.searchsorted(hits, starts)]
        for part in np.array_split(rng.permutation(len(chosen)), 4):
            spans = [bag.grams[:, bag.passage_starts[c]:ends[c]].ravel() for c in chosen[part]]
            sizes = np.maximum([np.count_nonzero(s < BUCKETS) for s in spans], MIN_GRAMS)
            spans = [s[~np.isnan(known[s])] for s in spans]
            grams, row = np.concatenate(spans), np.repeat(np.arange(len(spans)), [len(s) for s in spans])
            mean = np.stack([np.bincount(row, vectors[grams, d], len(spans)) for d in range(dims)], axis=1) / sizes[:, None]
            logits = mean @ weights + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            error = (p - np.stack([1 - label[part], label[part]], axis=1)) / len(part)
            to_mean = error @ weights.T / sizes[:, None]
            used, at = np.unique(grams, return_inverse=True)
            slope = np.stack([np.bincount(at, to_mean[row, d], len(used)) for d in range(dims)], axis=1)
            seen_v[used] += slope ** 2
            vectors[used] -= rate * slope / np.sqrt(seen_v[used])
            slope_w = mean.T @ error
            seen_w += slope_w ** 2
            weights -= 0.1 * slope_w / np.sqrt(seen_w)
    return ToxicityModel((vectors @ (weights[:, 1] - weights[:, 0])).astype(np.float32), float(bias[1]))


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int = 1500,
                    max_chars: int = 20_000) -> tuple[list[str], np.ndarray, float | None]:
    """Labelled texts to fit on, their labels, and the toxic share of all labels.

    At most ``per_class`` texts of each class, of at most ``max_chars`` characters each.

    This bounds what the driver fits on; which rows are taken depends only on a
    hash of doc_id.  A doc_id that several label rows mark counts as toxic if one
    of them does.  Rows without text, doc_id or label take no part.
    """
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    usable = docs.where(F.length("text").between(1, max_chars))
    ids = usable.select("doc_id").join(marks, "doc_id").distinct()
    chosen = [r for wanted in (0, 1) for r in ids.where(F.col("_toxic") == wanted)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).collect()]
    # At most 2 * per_class ids, so only the chosen texts leave the executors: the smallest one of each id.
    picked = docs.sparkSession.createDataFrame(chosen, ids.schema)
    found = (usable.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
             .groupBy("doc_id", "_toxic").agg(F.min("text").alias("text")).orderBy("doc_id").collect())
    share = marks.agg(F.avg(F.col("_toxic").cast("double"))).first()[0]
    return [r["text"] for r in found], np.array([r["_toxic"] for r in found], dtype=int), share


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole ``text`` in column ``name`` (NULL and empty texts get the prior)."""
    shared = docs.sparkSession.sparkContext.broadcast((model.odds, model.bias))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        fitted = ToxicityModel(*shared.value)
        listed = [t if isinstance(t, str) else None for t in texts]
        return pd.Series(np.concatenate([fitted.scores(part) for part in groups(listed)]) if listed else [], dtype=float)

    return docs.withColumn(name, score(F.col("text").cast("string")))
