"""Phrase collocations against plain counting, on invented rows with NULLs, repeats and odd spacing."""

import random
import re
from collections import Counter

from wxlake.llm import collocations

WORDS = ["the", "Storm", "é", "of", "rain", "ice", "sky", "x y"]


def texts(seed, count=80):
    rnd = random.Random(seed)
    phrases = [" ".join(rnd.choices(WORDS, k=rnd.randint(2, 7))) for _ in range(8)]
    made = []
    for i in range(count):
        parts = [rnd.choice(phrases) if rnd.random() < 0.7 else rnd.choice(WORDS) for _ in range(rnd.randint(0, 40))]
        text = "".join(p + rnd.choice([" ", "  ", "\t", ". ", ",", "\r\n", " ?! "]) for p in parts)
        made.append((i, text, rnd.choice(["en", "en", "de", None, "und"])))
    return [*made, made[3], (None, made[5][1], "en"), (900, None, "en"), (901, "", None), (902, " .\t, ", "fr"), (903, "the " * 300, "en")]


def expected(rows, min_count, max_words, top, percent):
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                for at in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[at:at + size])] += 1
    found = []
    for lang, seen in counts.items():
        ranked = []
        for phrase, a in seen.items():
            if len(phrase) < 2 or a < min_count:
                continue
            inside = [f for other, f in seen.items() if len(other) > len(phrase) and f >= min_count and any(
                other[i:i + len(phrase)] == phrase for i in range(len(other)))]
            if any(100 * f >= percent * a for f in inside):
                continue
            score, k = min((1000 * a * totals[lang] // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def test_collocations_equal_plain_counting(spark):
    rows = texts(1)
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, lang string, phrase string, times int")
    for percent, top in ((100, 2000), (60, 7)):
        got = collocations.collocations(spark, docs, min_count=6, max_words=5, top=top, covered_percent=percent)
        assert sorted(map(tuple, got.collect())) == expected(rows, 6, 5, top, percent)


def test_chunks_overlap_by_one_window_and_hold_the_text():
    text = "Ice  of the sky, the sky. " * 3 + "rain"
    chunks = [c.split(b" ") for c in collocations.parse_chunks(text, 3, every=3)]
    assert len(chunks) > 1 and all(a[-3:] == b[:3] for a, b in zip(chunks, chunks[1:]))
    tokens = [t for c in chunks for t in c[:-3]]
    assert b" ".join(tokens).decode() == " \n ".join(["ice of the sky", "the sky"] * 3 + ["rain"])


def test_large_counts_stay_exact(spark):
    """Invented counts whose products pass 64 bits."""
    rows = [(987654321987, 98765432198765, 987654321999, 987654322001)]
    made = spark.createDataFrame(rows, "a long, n long, l long, r long").select(collocations.cut_score())
    a, n, left, right = rows[0]
    assert made.first()[0] == 1000 * a * n // (left * right)


def test_no_documents(spark):
    assert collocations.collocations(spark, spark.createDataFrame([], "text string, lang string")).count() == 0
