"""The corpus pipeline, stage by stage, on a small made-up corpus with NULL, empty and repeated texts."""

import random

import corpus_pipeline


def test_every_stage_keeps_what_it_should(spark, scratch):
    rnd = random.Random(7)
    words = ["".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(3, 9))) for _ in range(400)]

    def text(count):
        return " ".join(rnd.choices(words, k=count))

    clean = {i: text(60) for i in range(40)}
    passage, line = text(30), text(12)
    rows = {**clean, 100: None, 101: "", 102: clean[3], 103: f"{text(3)} {passage} {text(3)}", 104: f"{text(40)}\n{line}", 105: f"{text(40)}\n{line}"}
    rows |= {200 + i: f"{text(20)} you stupid idiot {text(20)}" for i in range(30)}
    docs = [(i, t, "en", "made-up", len(t or "")) for i, t in rows.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i in rows if i < 40 or i >= 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = found.columns, {}
    for at, (name, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, found, scratch)
        assert found.columns[:len(columns)] == columns and (at == 4 or found.columns == columns)
        path = f"{scratch}/stage-{at}"
        found.write.parquet(path)
        found = spark.read.parquet(path)
        kept[name] = {r.doc_id: r.text for r in found.collect()}
    toxicity, lines, near, benchmark, tokens = kept.values()
    # A model learnt from some sixty labels may take one clean text in twenty for a toxic one.
    clean = clean.keys() & toxicity.keys()
    assert not [i for i in toxicity if i >= 200] and len(clean) >= 38
    assert line in lines[104] and line not in lines[105] and lines.keys() == toxicity.keys()
    assert len({3, 102} & near.keys()) == 1 and near.keys() >= clean - {3}
    assert near.keys() - benchmark.keys() == {103}
    assert tokens == benchmark and found.where("doc_id = 0").first().ids
    assert corpus_pipeline.run(spark, scratch).count() == len(tokens)
