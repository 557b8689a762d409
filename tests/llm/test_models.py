"""Quality network, URL models and vector search against held-out rows and brute force."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from lexitally.llm import quality, url_filter, vector_search

from .rows import ODD_TEXTS, documents, prose


def test_quality_tells_held_out_junk_from_prose(spark):
    good = [prose(i, 150) for i in range(300)]
    bad = [" | ".join(prose(i + 500, 80).split()) for i in range(100)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(400) if i % 5] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    model = quality.train_quality(docs, labels)
    rows = docs.where("doc_id % 5 = 0").select("doc_id", quality.quality_score(spark, F.col("text"), model).alias("score")).collect()
    right = [(r.score >= 0.5) == (r.doc_id < 300) for r in rows]
    assert sum(right) >= 0.95 * len(right)


def test_quality_scores_odd_texts_and_untrained(spark):
    docs, none = documents(spark), spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train_quality(docs, none)
    scores = docs.select(quality.quality_score(spark, F.col("text"), model).alias("score")).collect()
    assert len(scores) == docs.count()
    assert all(0 <= r.score <= 1 for r in scores)


def test_quality_blocks_cover_the_whole_text(monkeypatch):
    model = quality.ByteCnn()
    texts = [t or "" for t in ODD_TEXTS] + [prose(1, 900)]
    whole = [model.score(t) for t in texts]
    monkeypatch.setattr(quality, "BLOCK", 2 * quality.CHUNK)
    assert np.allclose(whole, [model.score(t) for t in texts])


RULES = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"), url_filter.Rule("allow", "www.example.com", "/en/")]


def test_longest_rule_decides(spark):
    cases = {
        "http://a.b.Com/x?y": ("a.b.com", "/x", "com/", "allow"),
        "https://shop.example.com/en/1#t": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "x://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://?a://b.com/": ("", "", None, "allow"),
        "a.com/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages, [*RULES[:1], *RULES[2:]]).collect() + url_filter.judge_urls(pages.where("page_id = 1"), RULES).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert got == dict(enumerate(cases.values()))
    assert url_filter.judge_urls(pages.limit(0), RULES).collect() == []


def test_url_models_tell_held_out_urls_apart():
    rnd = random.Random(1)
    good = [f"http://news{rnd.randint(1, 99)}.org/article/{rnd.randint(1, 10**6)}" for _ in range(400)]
    bad = [f"http://win-casino{rnd.randint(1, 99)}.biz/bonus?id={rnd.randint(1, 10**6)}" for _ in range(400)]
    model = url_filter.UrlModel.fit(good[:300], bad[:300])
    assert all(model.ratio(u) >= model.threshold for u in good[300:])
    assert all(model.ratio(u) < model.threshold for u in bad[300:])



def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    rnd = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rnd.normal(0, 0.2, 16)]) for i in range(350)]
    rows += [(i, rows[7][1]) for i in range(350, 380)] + [(7, rows[7][1]), (20, rows[20][1])]  # ties and repeated ids
    odd = [(400, None), (410, []), (420, [1.0, None]), (430, [math.nan] * 16), (440, [math.inf] * 16), (None, rows[1][1]), (460, [0.5, 0.25]), (461, [1.0, 1.0])]
    frame = spark.createDataFrame([(i, v, 1, 2) for i, v in rows + odd], "vec_id long, embedding array<double>, row int, size int")
    found = vector_search.top_k_products(frame, F.col("vec_id") % 10 == 0, 5).collect()
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows + odd[-2:]]
    expected = []
    for a, (i, q) in enumerate(usable):
        if i % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(q, c)), j) for b, (j, c) in enumerate(usable) if b != a and len(c) == len(q))
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.top_k_products(frame.limit(0), F.col("vec_id") % 10 == 0, 5).collect() == []
