"""Benchmark passages in training documents, found with a positional inverted index.

The index stores, for every benchmark word, where it stands in which document.
A passage is looked up from its rarest word: each posting, moved back by the
word's offset in the item, names a place where the item may begin.  The lists of
the item's other words are then intersected at those places only.  Everything is
a join or an aggregate over rows of a few numbers; texts are read once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.llm.tables import broadcast_if_small, stored, text_key

_SEPARATORS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())
_END = ""  # the posting that closes a document; its position is the document's length


def words(text: Column) -> Column:
    """Runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters, in order; none for NULL."""
    plain = F.trim(F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase + _SEPARATORS,
                               string.ascii_lowercase + " " * len(_SEPARATORS)))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " +"))


def item_terms(spark: SparkSession, items: DataFrame) -> DataFrame:
    """(entry, item_id, n, offset, term): the words of every benchmark row, numbered from 0; n is their number."""
    numbered = items.select(F.monotonically_increasing_id().alias("entry"), F.col("item_id"), words(F.col("text")).alias("w"))
    return stored(spark, numbered.select("entry", "item_id", F.size("w").alias("n"), F.posexplode("w").alias("offset", "term")),
                  "item-terms")


def token_postings(spark: SparkSession, docs: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The index of ``docs`` (doc_id, text) for the distinct ``terms``: (row, doc_id, term_id, position), and its terms.

    ``row`` tells apart texts that share a doc_id.  Every document, empty ones
    included, has one posting of the empty term, at the position after its last
    word.
    """
    ids = stored(spark, terms.select("term").distinct().union(spark.createDataFrame([(_END,)], "term string")).select(
        "term", F.monotonically_increasing_id().alias("term_id")), "terms")
    tokens = docs.select(F.col("doc_id"), text_key().alias("row"), F.posexplode(
        F.concat(words(F.col("text")), F.array(F.lit(_END)))).alias("position", "term"))
    return stored(spark, tokens.join(broadcast_if_small(ids), "term").select("row", "doc_id", "term_id", "position"), "postings"), ids


def phrase_matches(spark: SparkSession, postings: DataFrame, terms: DataFrame, window: int = 13,
                   slack: int = 0) -> DataFrame:
    """(row, entry, item_id, position) of every document word inside an occurrence of a window.

    A window is ``window`` consecutive words of an item (the whole item if it has
    fewer).  With ``slack`` 0 it occurs where its words follow each other exactly;
    otherwise each word may stand up to ``slack`` words from its place.
    ``terms`` are item terms with the index's ``term_id``.
    """
    size = F.least(F.col("n"), F.lit(window))
    counts = postings.join(terms.select("term_id").distinct(), "term_id").groupBy("term_id").count()
    weighed = terms.join(counts, "term_id", "left").select(
        "entry", "n", "offset", "term_id", F.struct(F.coalesce("count", F.lit(0)), "offset", "term_id").alias("rarity"))
    # The rarest word of each window: a word stands for all windows in which nothing is rarer.
    starts = F.explode(F.sequence(F.greatest(F.col("offset") - size + 1, F.lit(0)), F.least("offset", F.col("n") - size)))
    anchors = (weighed.select("entry", "rarity", starts.alias("start")).groupBy("entry", "start")
               .agg(F.min("rarity").alias("rarest")).select("entry", "rarest.offset", "rarest.term_id").distinct())
    places = stored(spark, postings.join(broadcast_if_small(stored(spark, anchors, "anchors")), "term_id").select(
        "row", "entry", (F.col("position") - F.col("offset")).alias("begin")).distinct(), "places")

    drift = F.explode(F.sequence(F.lit(-slack), F.lit(slack))) if slack else F.lit(0)
    wanted = places.join(terms, "entry").select("row", "entry", "begin", "item_id", "n", "offset", "term_id", drift.alias("drift"))
    wanted = wanted.withColumn("position", F.col("begin") + F.col("offset") + F.col("drift"))
    rows = broadcast_if_small(stored(spark, places.select("row").distinct(), "candidates"))
    near = postings.join(rows, "row", "left_semi").select("row", "term_id", "position").distinct()
    found = wanted.join(near, ["row", "term_id", "position"])
    # Consecutive matched words of one place form a run; a run as long as a window holds occurrences.
    along = Window.partitionBy("row", "entry", "begin").orderBy("offset")
    runs = found.withColumn("run", F.col("offset") - F.dense_rank().over(along))
    in_run = Window.partitionBy("row", "entry", "begin", "run")
    length = F.max("offset").over(in_run) - F.min("offset").over(in_run) + 1
    return runs.withColumn("length", length).where(F.col("length") >= size).select("row", "entry", "item_id", "position")


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = 13, slack: int = 0,
                  min_share: float = 0.05) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its words inside benchmark passages and the items they come from.

    Columns: row, doc_id, n_words, n_hit, item_ids (sorted as strings) and
    contaminated: some word is hit, and at least ``min_share`` of all.  NULL and
    empty texts have no words; an item without words has no window; items
    without an id count as hits but are not listed.  Repeated items and documents
    are judged like any other.  More columns are ignored.
    """
    terms = item_terms(spark, items)
    postings, ids = token_postings(spark, docs, terms)
    terms = stored(spark, terms.join(ids, "term").drop("term"), "indexed-terms")
    matches = phrase_matches(spark, postings, terms, window, slack)
    by_word = matches.groupBy("row", "position").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    hits = by_word.groupBy("row").agg(F.count("*").alias("n_hit"),
                                      F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    sizes = postings.join(ids.where(F.col("term") == _END), "term_id").select(
        "row", "doc_id", F.col("position").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sizes.join(hits, "row", "left").select(
        "row", "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(min_share).cast("decimal(9,6)"))).alias("contaminated"))


def without_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` without the rows whose texts are contaminated by ``items``.

    A clean row that shares its doc_id with a contaminated one stays.
    """
    bad = contamination(spark, docs, items, window).where("contaminated").select(F.col("row").alias("_bad_row")).distinct()
    return docs.join(bad, text_key() == F.col("_bad_row"), "left_anti")
