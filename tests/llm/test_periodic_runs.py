import random

import numpy as np
from pyspark.sql import functions as F

from lexitally.llm.periodic_runs import find_runs, periodic_runs

from .rows import collected, documents


def brute_force(words, least_length, least_repeats):
    """All runs by comparing the words with themselves at every distance."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(least_length, least_repeats * period):
                part = words[start : start + length]
                if all(part[p:] != part[:-p] for p in range(1, period)):
                    found.add((start, length, period))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rnd = random.Random(4)
    for _ in range(1_000):
        words = [rnd.randrange(rnd.choice((1, 2, 4))) for _ in range(rnd.randint(0, 45))]
        if words and rnd.random() < 0.5:
            first = rnd.randrange(len(words))
            period = rnd.randint(1, 1 + (len(words) - first) // 3)
            words = [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)]
        for least in ((6, 4), (2, 2), (4, 3)):
            assert [tuple(run) for run in periodic_runs(np.array([*words, 9]), *least)] == brute_force(words, *least)


def test_runs_and_collapsed_texts(spark):
    texts = [
        None, "", " \n", "one", "a a a a a", "a a a a a a", "x " + "very good \t" * 4 + "very end", "Ab ab " * 9,
        "né e " * 8, "one two " * 30_000 + "three", "a b c a b c a b c a b d", "p q p q p q p q r s t r s t r s t r s t",
    ]
    docs = documents(spark, texts)
    rows = docs.select("doc_id", "text", find_runs(F.col("text")).alias("f")).collect()
    assert len(rows) == len(collected(docs))
    for row in rows:
        words = (row.text or "").encode().split()
        runs = [(r.start, r.length, r.period) for r in row.f.runs]
        if len(words) < 1_000:
            assert runs == brute_force(words, 6, 4)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.f.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    by_id = {row.doc_id: row.f for row in rows}
    assert by_id[9].runs[0].length == 60_000 and by_id[9].collapsed == "one two three"
    assert by_id[6].collapsed == "x very good end"


def test_texts_do_not_run_into_each_other(spark):
    rows = documents(spark, ["a a a"] * 20).select(find_runs(F.col("text")).alias("f")).collect()
    assert all(row.f.runs == [] for row in rows)


def test_empty_table(spark):
    assert documents(spark, []).select(find_runs(F.col("text"))).collect() == []
