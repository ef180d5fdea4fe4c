"""Repeated lines across a corpus, exact or within a few edits, by a segment-partition join.

Two lines at most k edits apart agree on one of k + 1 segments of the shorter
one.  Every line is therefore filed under its segments and looked up under the
substrings that could be a segment of a line up to k characters shorter; lines
that meet are verified by an edit distance computed in a band around the diagonal.
Only hashes are shuffled until a line has met another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.components import connected_components
from wxlake.llm.tables import broadcast_if_small, stored, text_key

MIN_CHARS = 20  # By default, shorter lines repeat others only exactly: a few edits make a different line of them.
BLOCK_LINES = 128
# An edit changes the counts of at most two characters by one; lines whose counts of these differ by more are not measured.
COUNTED = "etaoinsrhdlu "


def numbered_lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, without blanks around it.

    Columns: row, copy (the same for equal texts), doc_id, position, line and its hashes id1 and id2.
    """
    text = F.col("text").cast("string")
    lines = docs.select(text_key().alias("row"), F.xxhash64(text).alias("copy"), F.col("doc_id"),
                        F.posexplode(F.split(text, "\n")).alias("position", "line"))
    return lines.withColumn("line", F.trim("line")).where("line <> ''").withColumns(
        {"id1": F.xxhash64("line"), "id2": F.xxhash64(F.lit(1), F.col("line"))})


def _segment(number: int, length: Column, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a segment of a line of ``length`` characters; the last one takes the rest."""
    even = F.floor(length / (edits + 1)).cast("int")
    return even * number, even if number < edits else length - even * edits


def segment_keys(line: Column, chars: Column, edits: int) -> Column:
    """Hashes under which a line is filed (``own``) or looked up among lines up to ``edits`` characters shorter.

    ``chars`` is the line's length.  A segment that matches with ``a`` edits before it has moved by at most a;
    of the places so possible only those are taken that some segment must hit
    (multi-match-aware selection), which is enough for every pair.
    """
    keys = []
    for shorter in range(edits + 1):
        length = chars - shorter
        for number in range(edits + 1):
            start, size = _segment(number, length, edits)
            low, high = max(-number, shorter - (edits - number)), min(number, shorter + (edits - number))
            for shift in range(low, high + 1):
                keys.append(F.struct(F.xxhash64(F.lit(number), length, F.substring(line, start + shift + 1, size)).alias("key"),
                                     F.lit(not shorter and not shift).alias("own")))
    return F.array(*keys)


def _links(spark: SparkSession, lines: DataFrame, firsts: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Every two distinct lines of at least ``min_chars`` characters that are at most ``edits`` edits apart, once.

    Columns: later and earlier (first place and hashes of the line), later_times and earlier_times (its places).
    """
    lines = lines.where(F.length("line") >= min_chars)
    measured = lines.select("id1", "id2", "line", F.length("line").alias("chars"))
    filed = measured.select("id1", "id2", F.explode(segment_keys(F.col("line"), F.col("chars"), edits)).alias("at")).select(
        "id1", "id2", "at.*")
    # A key matters if a line filed under it meets another one; equal lines have equal ids.
    meeting = filed.groupBy("key").agg(F.min("id1").alias("low"), F.max("id1").alias("high"), F.max("own").alias("own"))
    meeting = stored(spark, meeting.where("own and low <> high").select("key"), "meeting-segments")
    members = stored(spark, filed.join(broadcast_if_small(meeting), "key").select("key", "id1", "id2").distinct(), "segment-members")
    ids = stored(spark, members.select("id1", "id2").distinct(), "meeting-lines")
    texts = lines.join(broadcast_if_small(ids), ["id1", "id2"], "left_semi").groupBy("id1", "id2").agg(F.min("line").alias("line"))
    node = F.struct("first.doc_id", "first.row", "first.position", "id1", "id2")
    known = stored(spark, texts.join(firsts, ["id1", "id2"]).select("id1", "id2", "line", node.alias("later"),
                                                                  F.col("times").alias("later_times")), "meeting-texts")

    # A group is compared in cells of two blocks of lines, so a popular segment is many tasks' work.
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_LINES).cast("int").alias("blocks"))
    own, other = F.pmod("id2", "blocks").cast("int"), F.col("other")
    dealt = (members.join(blocks, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", "id1", "id2", own.alias("own"), F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    counts = {f"n{i}": F.length("line") - F.length(F.translate("line", c, "")) for i, c in enumerate(COUNTED)}
    cells = stored(spark, dealt.join(known.withColumns(counts), ["id1", "id2"]), "segment-cells")
    # Comparing costs far more than its few bytes suggest, so the cells keep as many tasks as the session shuffles into.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = cells.repartition(tasks, "key", "low", "high")
    earlier = cells.select(*[F.col(c).alias(f"model_{c}") for c in ("key", "low", "high", "own", "line", *counts)],
                           F.col("later").alias("earlier"), F.col("later_times").alias("earlier_times"))
    apart = sum((F.abs(F.col(n) - F.col(f"model_{n}")) for n in counts), F.lit(0))
    # Lines of one block are compared in the cell of that block alone.
    once = (F.col("own") != F.col("model_own")) | (F.col("low") == F.col("high"))
    similar = once & (apart <= 2 * edits) & (F.col("earlier") < F.col("later")) & (F.levenshtein("model_line", "line", edits) >= 0)
    same_cell = [F.col(c) == F.col(f"model_{c}") for c in ("key", "low", "high")]
    return cells.join(earlier, [*same_cell, similar]).select("later", "later_times", "earlier", "earlier_times").distinct()


def _compared(spark: SparkSession, docs: DataFrame, edits: int, min_chars: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All lines, the first place and number of places of each distinct one, and the links between these."""
    lines = numbered_lines(docs)
    firsts = stored(spark, lines.groupBy("id1", "id2").agg(
        F.min(F.struct("doc_id", "row", "position", "copy")).alias("first"), F.count("*").alias("times")), "first-lines")
    return lines, firsts, stored(spark, _links(spark, lines, firsts, edits, min_chars), "line-links")


def _classes(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(id1, id2, late, near, root) of every linked line.

    late: an earlier line is similar; near: places of all similar lines; root: the earliest line reachable over links.
    """
    ends = links.select(F.col("later").alias("node"), F.lit(True).alias("late"), F.col("earlier_times").alias("near")).union(
        links.select("earlier", F.lit(False), "later_times"))
    counted = ends.groupBy("node").agg(F.max("late").alias("late"), F.sum("near").alias("near"))
    roots = connected_components(spark, links.select(F.col("later").alias("src"), F.col("earlier").alias("dst")))
    return counted.join(roots, "node").select("node.id1", "node.id2", "late", "near", "root")


def _met_again(lines: DataFrame, firsts: DataFrame, linked: DataFrame, within: str, **columns: Column) -> DataFrame:
    """(row, position, again, columns) of the lines that occur more than once or are in ``linked`` (id1, id2, late, ...).

    again: the line repeats an earlier one.  It does not repeat its first place,
    nor that place in rows with the same value of ``within``.
    """
    spark = lines.sparkSession
    marked = firsts.join(broadcast_if_small(stored(spark, linked, "linked-lines")), ["id1", "id2"], "left").where(
        "times > 1 or late is not null").select(
        "id1", "id2", F.coalesce("late", F.lit(False)).alias("late"), F.col(f"first.{within}").alias("home"),
        F.col("first.position").alias("place"), *[c.alias(name) for name, c in columns.items()])
    again = F.col("late") | (F.col(within) != F.col("home")) | (F.col("position") != F.col("place"))
    return lines.join(broadcast_if_small(stored(spark, marked, "marked-lines")), ["id1", "id2"]).select(
        "row", "position", again.alias("again"), *columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, edits: int = 2, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): which of its lines repeat an earlier line of the corpus.

    Columns: row, doc_id, n_lines (lines that are not blank), repeated (numbers of
    the repeated ones, from 0 over all lines of the text), copied (all of them
    repeat) and classes: for each line that is equal or similar to another, its
    number, its class and its links.  A class is named by the place of the earliest
    line that can be reached from one similar line to the next; links counts the
    other places in the corpus where an equal or similar line stands.  Lines are ordered by doc_id, then by place; a line repeats an equal
    earlier one or, if both have at least ``min_chars`` characters (0: however short they are), one from which at
    most ``edits`` characters are inserted, deleted or replaced.  Every earlier line counts,
    repeated or not.  NULL and empty texts have no lines; rows that agree in
    doc_id and text are judged as one; more columns are ignored.
    """
    taking_part = F.filter(F.split(F.col("text").cast("string"), "\n"), lambda line: F.trim(line) != "")
    listed = docs.select(text_key().alias("row"), "doc_id",
                         F.when(taking_part.isNull(), 0).otherwise(F.size(taking_part)).alias("n_lines"))
    lines, firsts, links = _compared(spark, docs, edits, min_chars)
    root = F.coalesce(*[F.when(F.col(c).isNotNull(), F.struct(
        F.col(f"{c}.doc_id").alias("doc_id"), F.col(f"{c}.row").alias("row"), F.col(f"{c}.position").alias("line"))) for c in ("root", "first")])
    met = _met_again(lines, firsts, _classes(spark, links), "row", class_id=root,
                     links=F.col("times") - 1 + F.coalesce("near", F.lit(0)))
    met = met.groupBy("row").agg(F.sort_array(F.collect_set(F.struct(
        F.col("position").alias("line"), "class_id", "links", "again"))).alias("met"))
    repeated = F.coalesce(F.transform(F.filter("met", lambda x: x["again"]), lambda x: x["line"]), F.array().cast("array<int>"))
    classes = F.transform("met", lambda x: x.dropFields("again"))
    return listed.join(met, "row", "left").select(
        "row", "doc_id", "n_lines", repeated.alias("repeated"),
        ((F.col("n_lines") > 0) & (F.size(repeated) == F.col("n_lines"))).alias("copied"),
        F.when(F.col("met").isNull(), F.array()).otherwise(classes).alias("classes"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, edits: int = 2, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text`` and ``n_chars``, if there is one, brought up to date.

    Exact copies of a text lose the lines that its first copy loses, and so stay
    copies for document-level deduplication to find.  A document made up of
    repeated lines only is left without them, as an empty text or blank lines.
    """
    lines, firsts, links = _compared(spark, docs, edits, min_chars)
    late = links.select("later.id1", "later.id2").distinct().withColumn("late", F.lit(True))
    changed = _met_again(lines, firsts, late, "copy").where("again").groupBy(F.col("row").alias("_row")).agg(
        F.collect_set("position").alias("_repeated"))
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(F.filter(
        F.split("text", "\n"), lambda line, i: ~F.array_contains("_repeated", i)), "\n"))
    joined = docs.join(stored(spark, changed, "changed-documents"), text_key() == F.col("_row"), "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_repeated").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return joined.select(*docs.columns)
