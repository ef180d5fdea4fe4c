"""Text operators against brute force, on small invented rows that include NULLs, repeats and ties."""

import base64
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from wxlake.llm import bytebpe, contamination, linededup, pitmanyor, repeats, simhash, tokenfiles, toxicity
from wxlake.llm.components import connected_components
from wxlake.llm.tables import crc_remainder
from pyspark.sql import functions as F

WORDS = [a + b for a in ("th", "er", "on", "é", "st") for b in ("", "an", "re", "ing", "ou")]


def texts(seed, count=60, longest=60):
    rnd = random.Random(seed)
    lines = [" ".join(rnd.choice(WORDS) for _ in range(rnd.randint(4, 12))) for _ in range(12)]
    made = ["\n".join(rnd.choice(lines) if rnd.random() < 0.6 else " ".join(rnd.choices(WORDS, k=6))
                      for _ in range(rnd.randint(0, longest // 8))) for _ in range(count)]
    return [*enumerate(made), (None, made[3]), (5, made[5]), (7, None), (200, ""), (201, "x")]


def frame(spark, rows):
    """Rows with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "r") for i, t in rows], "doc_id long, text string, score int, row string")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_byte_strings_that_started_earlier(spark):
    rows = texts(1)
    seen, want = set(), []
    distinct = sorted({(i is not None, i or 0, t or "") for i, t in rows})
    for known, i, t in distinct:
        data, gone = t.encode(), set()
        for at in range(len(data) - 39):
            part = data[at:at + 40]
            if part in seen:
                gone.update(range(at, at + 40))
            seen.add(part)
        want.append((i if known else None, bytes(b for n, b in enumerate(data) if n not in gone)))
    got = {(r.doc_id, bytes(r.kept)) for r in repeats.without_repeats(spark, frame(spark, rows), 40).collect()}
    assert got == set(want)


def test_long_runs_are_equal_only_as_a_whole():
    """Bytes made up around one string of least hash, so that all their windows form a single run."""
    rnd = np.random.default_rng(8)
    noise = rnd.integers(0, 256, 300_000).astype(np.uint8)
    at = repeats.string_hashes(noise, repeats.GRAM).argmin()
    data = np.concatenate([part for _ in range(8) for part in (noise[at:at + repeats.GRAM], rnd.integers(0, 256, 30).astype(np.uint8))])
    other = data.copy()
    other[len(data) // 2 - 10] ^= 1
    (_, (a,), (first,), (last,), _), (_, (b,), _, _, _) = (repeats.window_runs(x, 100) for x in (data, other))
    assert last - first > 200 and a != b


@pytest.mark.parametrize("min_chars", [linededup.MIN_CHARS, 0])
def test_lines_near_an_earlier_line(spark, min_chars):
    rnd = random.Random(4)

    def changed(line):
        at = rnd.randrange(len(line))
        return line[:at] + rnd.choice(["", "q", "é"]) + line[at + rnd.randint(0, 1):]

    rows = [(i, "\n".join(changed(x) if rnd.random() < 0.5 else x for x in (t or "").split("\n") if x)) for i, t in texts(2, 40)]
    rows += [(300, "短い文です。\nan er"), (301, "an er\n \nan es\n短い文です。")]
    lines = []
    for r in frame(spark, rows).select("doc_id", repeats.text_key().alias("key"), "text").distinct().collect():
        lines += [((r.doc_id is not None, r.doc_id or 0, r.key, n), x.strip(" ")) for n, x in enumerate(r.text.split("\n"))
                  if x.strip(" ")]
    lines.sort()
    want = {at for n, (at, x) in enumerate(lines) if any(
        x == y or min(len(x), len(y)) >= min_chars and abs(len(x) - len(y)) <= 2 and edits(x, y) <= 2 for _, y in lines[:n])}
    found = linededup.repeated_lines(spark, frame(spark, rows), min_chars=min_chars).collect()
    assert {(r.doc_id is not None, r.doc_id or 0, r.row, n) for r in found for n in r.repeated} == want and want

    near = {at: [other for other, y in lines if other != at and (
        x == y or min(len(x), len(y)) >= min_chars and abs(len(x) - len(y)) <= 2 and edits(x, y) <= 2)] for at, x in lines}
    root = {}
    for at in near:
        reached = [] if at in root else [at]
        for node in reached:
            if node not in root:
                root[node] = at
                reached.extend(near[node])
    classes = {(r.doc_id is not None, r.doc_id or 0, r.row, c.line): (
        (c.class_id.doc_id is not None, c.class_id.doc_id or 0, c.class_id.row, c.class_id.line), c.links) for r in found for c in r.classes}
    assert classes == {at: (root[at], len(others)) for at, others in near.items() if others}


def test_repeated_lines_leave_documents_made_of_them(spark):
    a, b, c = (" ".join(WORDS[n:n + 8]) for n in (0, 8, 16))
    rows = [(1, f"{a}\n{b}"), (2, f"{c}\n{a}"), (3, f"{b}\n{c}"), (4, f"{c}\n{a}"), (5, f"{a}\n{b}"), (6, None)]
    kept = linededup.without_repeated_lines(spark, frame(spark, rows)).collect()
    assert {r.doc_id: r.text for r in kept} == {1: f"{a}\n{b}", 2: c, 3: "", 4: c, 5: f"{a}\n{b}", 6: None}


def test_benchmark_passages(spark):
    rows = texts(3)
    items = [(str(i), " ".join((t or "").split()[2:18])) for i, t in rows[:9]] + [("short", "er st"), ("none", ""), ("null", None)]
    found = contamination.contamination(spark, frame(spark, rows), spark.createDataFrame(items, "item_id string, text string"), 6)

    def split(t):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower())

    windows = {}
    for name, t in items:
        w = split(t)
        size = min(6, len(w))
        for at in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[at:at + size]), set()).add(name)
    want = []
    for i, t in rows:
        w, hit, names = split(t), set(), set()
        for size in {len(k) for k in windows}:
            for at in range(len(w) - size + 1):
                if tuple(w[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    names |= windows[tuple(w[at:at + size])]
        want.append((str(i), len(w), len(hit), sorted(names)))
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids) for r in found.collect()) == sorted(want)


def test_near_duplicate_groups(spark):
    rnd = random.Random(6)
    rows = [(i, t) for i, t in texts(5)]
    rows += [(300 + n, (t or "") + " " + rnd.choice(WORDS)) for n, (_, t) in enumerate(rows[:30])]
    marks = [simhash.fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if bin(marks[i] ^ marks[j]).count("1") <= 2) for i in range(len(rows))]
    want = []
    for n, (i, _) in enumerate(rows):
        ids = [rows[m][0] for m in range(len(rows)) if group[m] == group[n] and rows[m][0] is not None]
        want.append((str(i), str(min(ids, default=None))))
    found = simhash.near_duplicates(spark, frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == sorted(want)
    assert simhash.one_of_each(spark, frame(spark, rows)).count() == len(set(group))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    roots = {r.node: r.root for r in connected_components(spark, spark.createDataFrame(links, "src long, dst long")).collect()}
    assert roots == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_bit_planes_give_hamming_distances():
    rnd = np.random.default_rng(1)
    values = rnd.integers(0, 1 << 63, 64, dtype=np.uint64)
    values[1:40] = values[0] ^ (np.uint64(1) << np.arange(39, dtype=np.uint64)) ^ np.uint64(5)
    for radius in range(5):
        near = int(simhash.within_radius(simhash.bit_planes(values), values[:1], radius)[0])
        assert near == sum(1 << j for j, v in enumerate(values) if bin(int(v) ^ int(values[0])).count("1") <= radius)


def test_prefix_encoding_equals_merging():
    merges = [b"th", b"er", b"the", b"in", b"ing", b"her", b" t", b" the", b"aa", b"aaa", b"re", b"ere"]
    ranks = {bytes([i]): i for i in range(256)} | {m: 256 + n for n, m in enumerate(merges)}
    bpe, rnd = bytebpe.ByteBpe(ranks), random.Random(2)
    for _ in range(400):
        data = "".join(rnd.choice("thering a") for _ in range(rnd.randint(3, 14))).encode()
        prefix = bytebpe.PrefixEncoding(bpe, data[:5])
        prefix.append(data[5:])
        assert prefix.tokens() == bpe.merged(data)
        assert prefix.tokens(3) == bpe.merged(data[:3])
        assert bpe.decode(bpe.encode(data.decode())) == data


def test_byte_bpe_equals_the_library(spark, tmp_path):
    import os

    import tiktoken

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=bytebpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*texts(8), (9, "a" * 3000 + "  \n\n 12,5 中文 don't")]
    tokenizer = bytebpe.BpeFile(spark, path)
    encoded = bytebpe.decode_documents(bytebpe.encode_documents(frame(spark, rows), tokenizer), tokenizer).collect()
    for r in encoded:
        assert r.ids == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


@pytest.mark.parametrize("width", [1, 3, 16, 17, 32])
def test_packed_ids_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << min(width, 31), 1001).astype("<u4")
    packed = tokenfiles.pack(ids, width)
    assert (tokenfiles.unpack(packed, width, 0, 1001) == ids).all()
    assert (tokenfiles.unpack(packed, width, 333, 777) == ids[333:777]).all()


def test_token_files_keep_order_and_ids(spark):
    import os
    from zlib import crc32

    from tokenizers import Tokenizer

    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    library, start, want = Tokenizer.from_str(definition), 0, []
    rows = [(i, t) for i, t in texts(9) if i is not None and i != 5]
    for i, t in sorted(rows, key=lambda x: (x[0], x[1] is not None)):
        ids = library.encode(t or "", add_special_tokens=False).ids + [1]
        want.append((i, len(ids), crc32(np.array(ids, "<u4").tobytes())))
    got = tokenfiles.write_and_read(spark, frame(spark, rows), definition, 49_408, 1).orderBy("start").collect()
    for r in got:
        assert r.start == start
        start += r.n_tokens
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sorted(want)
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in got)


def test_misspelt_insults_are_recognised(spark):
    """Invented training texts; the held-out insults are misspelt."""
    rnd = random.Random(3)
    insults = ["idiot", "moron", "stupid", "worthless"]
    made = [" ".join(rnd.choices(WORDS, k=40)) for _ in range(400)]
    label = np.arange(400) % 2
    made = [t + " " + " ".join(rnd.choices(insults, k=3)) if y else t for t, y in zip(made, label)]
    model = toxicity.train(made, label, share=0.1)
    rows = [(1, "er an idiott and morron"), (2, "er an st on " * 900), (3, None), (4, ""), (5, "th on " * 900 + "idiots morons stupidd")]
    got = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(frame(spark, rows), model, "toxicity").collect()}
    assert got[1] > 0.5 > got[2] and got[5] > 0.5 and got[3] == got[4] == pytest.approx(0.1, abs=0.01)


def test_few_labels_suffice(spark, sf001):
    """Some 40 toxic examples; texts marked toxic without an insult in them cannot be found, so not all are asked for."""
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    held_out = crc_remainder(F.col("doc_id"), 4) == 2
    model = toxicity.train(*toxicity.training_sample(docs, labels.where(~held_out)))
    judged = toxicity.with_toxicity(docs.join(labels.where(held_out), "doc_id"), model, "odds").select("toxic", F.col("odds") >= 0.3)
    found = Counter(map(tuple, judged.collect()))
    assert found[1, True] >= 0.6 * (found[1, True] + found[1, False]) and found[0, True] <= 0.02 * found[0, False]


def test_words_of_one_text_are_no_evidence():
    """Invented texts: a word that a single toxic text holds says nothing, one that several hold does."""
    made = [f"{w} and so on" for w in ("plain", "simple", "ordinary", "common", "usual", "normal")] * 4
    model = toxicity.train([*made, "xylophone idiot", "idiot quartz", "an idiot", "idiot"], np.array([0] * 24 + [1] * 4))
    alone, several, nothing = model.scores(["xylophone", "idiot", "zebra"])
    assert alone == pytest.approx(nothing) and several > nothing + 0.1


def test_language_model_scores(spark):
    """Frequencies equal a plain count; invented texts whose words follow an order score better than by frequencies."""
    rnd = random.Random(4)
    ordered = [" ".join(WORDS[(start + 3 * i) % 25] for i in range(30)) for start in (rnd.randrange(25) for _ in range(80))]
    rows = [(i, t) for i, t in [*texts(10), *enumerate(ordered, 300), (500, "Unseen words")] if i is not None]
    got = pitmanyor.score_texts(spark, frame(spark, rows), F.col("doc_id") % 4 == 0).collect()
    tokens = {(i, t): [*(t or "").lower().encode().split(), b""] for i, t in rows}
    count = Counter(w for row in rows if row[0] % 4 for w in tokens[row])
    size = sum(count.values())
    want = [(i, i % 4 == 0, len(words), sum(w in count for w in words), size,
             round(sum(math.log10((count[w] + 1) / (size + len(count) + 1)) for w in words), 6)) for (i, _), words in
            ((row, tokens[row]) for row in rows)]
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(want)
    held = [r for r in got if r.held_out and 300 <= r.doc_id < 500]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in got)


def test_word_probabilities_after_each_context_sum_to_one():
    word, context = (x.ravel() for x in np.indices((30, 5)))
    n = np.random.default_rng(2).poisson(2.0, len(word))
    n[word == 29] = 0  # the unknown word
    known, model = n > 0, pitmanyor.Model(0.75, 1.0)
    for _ in range(4):
        *_, (tables, customers, parent) = pitmanyor.seatings(model, word[known], context[known], n[known], 7)
        totals = pitmanyor.Totals(np.append(np.bincount(context, n), customers.sum()),
                                  np.append(np.bincount(context[known], tables), parent.sum()))
        model = pitmanyor.Model(0.75, 1.0, (*model.history, totals))
    chance = pitmanyor.predictive(model, word, context, n, 7, burn_in=2)
    assert chance.min() > 0 and np.allclose(np.bincount(context, chance), 1)


def test_empty_tables(spark):
    empty, items = frame(spark, [(1, "x")]).where("false"), spark.createDataFrame([("a", "b c")], "item_id string, text string")
    for found in (simhash.near_duplicates(spark, empty), linededup.repeated_lines(spark, empty),
                  contamination.contamination(spark, empty, items), repeats.without_repeats(spark, empty),
                  pitmanyor.score_texts(spark, empty, F.lit(False))):
        assert found.count() == 0
