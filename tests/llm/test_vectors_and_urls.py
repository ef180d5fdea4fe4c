"""Vector search and URL rules against brute force."""

import numpy as np
from pyspark.sql import functions as F

from wxlake.llm import urlfilter, vectors


def test_recall_and_ties(spark):
    rnd = np.random.default_rng(2)
    points = rnd.normal(size=(3000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[100:160] = points[100]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (None, [1.0] * 16)]
    found = vectors.nearest_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 20 == 0, 10)
    got, hits = {}, 0
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 3000, 20):
        score = points @ points[q]
        order = [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:10]
        hits += len(set(order) & set(got[q]))
    assert hits >= 0.9 * 1500
    assert got[100] == [*range(101, 111)]


def test_few_vectors(spark):
    rows = [(20 * i, [1.0, float(i)]) for i in range(4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert vectors.nearest_vectors(spark, table, F.col("id") % 20 == 0).count() == 12
    assert vectors.nearest_vectors(spark, table.limit(1), F.col("id") % 20 == 0).count() == 0


def test_rules_and_unwanted_hosts(spark):
    rules = [urlfilter.Rule("net", "/", "block"), urlfilter.Rule("example.net", "/en/", "allow")]
    urls = {"https://a.example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
            "http://EXAMPLE.net/de": ("example.net", "/de", "net/", "block"),
            "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
            "http://x.net": ("x.net", "", None, "allow"),
            "http://x.org/a.net/": ("x.org", "/a.net/", None, "allow"),
            "http://free-bets.org/": ("free-bets.org", "/", None, "block"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urlfilter.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())


def test_patterns_over_several_words():
    patterns = ["*" + "ab" * 40 + "*", "a*c**", "**z"]
    found = urlfilter.GlobAutomaton(patterns).matches([b"x" + b"ab" * 40, b"abbc/d", b"a/c", b"q/z", b""])
    assert found.tolist() == [[True, False, False], [False, True, False], [False, False, False], [False, False, True], [False] * 3]
