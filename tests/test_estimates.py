"""Approximate, sampled and learned jobs against brute-force statements of their promises."""

import math
import os

import pytest
from pyspark.sql import functions as F

from lexitally.functions.matching import letter_tokens
from lexitally.plans import corpus
from lexitally.sources.store import Store, corpus_lines


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def exact_tokens(spark, base):
    s = Store(spark, base)
    lines = corpus_lines(s.files, s.lines).where(F.col("text").isNotNull())
    return lines.select("doc_id", F.explode(letter_tokens("text")).alias("token"))


def test_distinct_token_estimates(spark, base):
    exact = exact_tokens(spark, base).groupBy("doc_id").agg(F.countDistinct("token").alias("d"))
    est = corpus.approx_distinct_tokens_per_doc(spark, base)
    rows = exact.join(est, "doc_id").collect()
    assert len(rows) == exact.count()
    good = sum(1 for r in rows if r["d"] <= 100 or abs(r["distinct_tokens"] - r["d"]) <= 0.05 * r["d"])
    assert good >= 0.95 * len(rows)


def test_top_tokens_within_bound(spark, base):
    exact = {r["token"]: r["c"] for r in exact_tokens(spark, base).groupBy("token").agg(F.count("*").alias("c")).collect()}
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c100 = ranked[min(99, len(ranked) - 1)]
    got = {r["token"]: r["n"] for r in corpus.approx_top_tokens(spark, base).collect()}
    assert len(got) == min(100, len(exact))
    slack = 0.001 * total
    assert all(abs(n - exact[t]) <= slack for t, n in got.items())
    assert all(t in got for t, c in exact.items() if c > c100 + slack)
    assert all(exact[t] >= c100 - slack for t in got)


def test_count_quantiles_within_rank_tolerance(spark, base):
    counts = corpus.whole_word_counts(spark, base)
    per_kw = {}
    for r in counts.collect():
        per_kw.setdefault(r["keyword"], []).append(r["n"])
    for r in corpus.approx_count_quantiles(spark, base).collect():
        vals = sorted(per_kw[r["keyword"]])
        d = len(vals)
        assert r["docs"] == d
        tol = max(1, 0.01 * d)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * d) for k in ranks) <= tol + 1


def test_sampled_histogram_within_bound(spark, base):
    exact = {r["keyword"]: r["n_docs"] for r in corpus.dominant_report(spark, base).collect()}
    for r in corpus.sampled_dominant_histogram(spark, base).collect():
        m = exact[r["keyword"]]
        assert abs(r["n_docs_est"] - m) <= 4 * math.sqrt(9 * m) + 10


def test_clusters_are_a_fixed_point(spark, base):
    rows = corpus.keyword_profile_clusters(spark, base).collect()
    centers = {r["cluster"]: list(r["center"]) for r in rows}
    assert sorted(centers) == [0, 1, 2, 3]
    for c, center in centers.items():
        members = [r["share"] for r in rows if r["cluster"] == c]
        mean = [sum(v[i] for v in members) / len(members) for i in range(4)]
        assert all(abs(a - b) <= 1e-6 for a, b in zip(mean, center))
    for r in rows:
        d = [sum((x - y) ** 2 for x, y in zip(r["share"], centers[j])) for j in range(4)]
        assert d[r["cluster"]] <= min(d) + 1e-6


def test_clustering_no_points_gives_no_rows(spark):
    from lexitally.operators.clusters import kmeans_fixed_point

    rows, centers = kmeans_fixed_point(spark.createDataFrame([], "doc_id string, share array<double>"), "share", 4)
    assert rows.columns == ["doc_id", "share", "cluster", "center"]
    assert rows.collect() == [] and centers == []
