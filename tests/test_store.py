"""The corpus rules on a hand-made store with every kind of odd row."""

import datetime as dt

import pytest

from lexitally.plans import corpus, versions
from lexitally.functions.matching import letter_tokens
from lexitally.operators import counting
from lexitally.sources.store import DOC_FILES_SCHEMA, DOC_LINES_SCHEMA, lines_once

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)
ROOT = "/c/news"
HOST = "hdfs://h:1"


def f(fid, name, version, *, deleted=False, sub=False, arrived=0, root=ROOT):
    d = f"{root}/sub" if sub else root
    return (fid, f"{HOST}{d}/{name}", root, d, name, version, 10, None, "LF", False,
            T0 + dt.timedelta(days=version), T0 + dt.timedelta(hours=arrived), deleted)


FILES = [
    f(1, "a", 1, arrived=1),
    f(2, "a", 2, arrived=5),          # current version of a
    f(3, "b", 1, arrived=9),
    f(4, "b", 2, deleted=True, arrived=3),   # tombstone is current, and arrived before v1
    f(5, "_hidden", 1),
    f(6, ".swp", 1),
    f(7, "c", 1, sub=True),
    f(8, "a", 1, root="/c/other"),    # same name, other collection
    f(9, "empty", 1),                 # listed, no lines
]

LINES = [
    (1, 1, "education education", T0),
    (2, 1, "﻿sports Education", T0),
    (2, 2, "politics\rsports\r", T0),
    (2, 2, "politics\rsports\r", T0 + dt.timedelta(days=3)),   # re-delivered copy
    (2, 3, None, T0),
    (2, 4, "﻿not first line", T0),
    (3, 1, "sports", T0),
    (5, 1, "education", T0),
    (7, 1, "education", T0),
    (8, 1, "agriculture", T0),
    (99, 1, "education", T0),         # file not in the listing
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("store"))
    spark.createDataFrame(FILES, DOC_FILES_SCHEMA).write.parquet(f"{base}/doc_files.parquet")
    spark.createDataFrame(LINES, DOC_LINES_SCHEMA).write.parquet(f"{base}/doc_lines.parquet")
    return base


def test_corpus_scan(spark, store):
    rows = sorted(tuple(r) for r in corpus.scan(spark, store).collect())
    a = f"{HOST}{ROOT}/a"
    assert rows == sorted([
        (a, 2, 1, 0, "sports Education"),
        (a, 2, 2, 0, "politics"),
        (a, 2, 2, 1, "sports"),
        (a, 2, 4, 0, "﻿not first line"),
        (f"{HOST}/c/other/a", 8, 1, 0, "agriculture"),
    ])


def test_word_counts_follow_current_versions(spark, store):
    got = sorted(tuple(r) for r in corpus.whole_word_counts(spark, store).collect())
    a = f"{HOST}{ROOT}/a"
    assert got == sorted([
        (a, "education", 1),
        (a, "politics", 1),
        (a, "sports", 2),
        (f"{HOST}/c/other/a", "agriculture", 1),
    ])


def test_skipped_files(spark, store):
    got = {r["file_id"]: r["reason"] for r in corpus.skipped_file_audit(spark, store).collect()}
    assert got == {1: "superseded", 3: "superseded", 4: "deleted", 5: "hidden", 6: "hidden", 7: "subdirectory"}


def test_redelivery_audit(spark, store):
    got = {r["file_id"]: r for r in corpus.delivery_audit(spark, store).collect()}
    assert got[2]["rows"] == 5 and got[2]["lines"] == 4 and got[2]["redelivered"] == 1
    assert got[2]["null_lines"] == 1 and got[2]["late_rows"] == 1
    assert got[99]["listed"] is False and got[99]["late_rows"] is None


def test_out_of_order_versions(spark, store):
    got = [(r["file_id"], r["newer_version"]) for r in versions.late_versions(spark, store).collect()]
    assert got == [(3, 2)]


def test_line_stats_count_null_lines(spark, store):
    got = {r["file_id"]: r for r in corpus.line_statistics(spark, store).collect()}
    assert got[2]["lines"] == 4 and got[2]["null_lines"] == 1
    assert got[2]["word_hits"] == 4


def test_token_counts_count_redelivered_lines_once(spark, store):
    rows = corpus.letter_token_counts(spark, store).collect()
    assert {r.n for r in rows if r.token == "sports" and r.doc_id == f"{HOST}{ROOT}/a"} == {2}


def test_ignored_line_counts(spark, store):
    from lexitally.sources.store import ignored_line_counts, read_table

    row = ignored_line_counts(read_table(spark, store, "doc_files"), read_table(spark, store, "doc_lines")).first()
    assert (row["null_text"], row["unknown_file"], row["redelivered"]) == (1, 1, 1)


def test_only_redelivered_lines_are_shuffled(spark):
    rows = [(f, n, f"text {f} {n}") for f in (1, 2, None) for n in (*range(50), None)]
    lines = spark.createDataFrame(rows + rows[::7] + rows[::14], "file_id long, line_no long, text string")
    once = lines_once(lines)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("BroadcastHashJoin"), plan.count("hashpartitioning(")) == (2, 1)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(rows, key=str)


def test_long_and_short_files_are_counted_alike(spark, monkeypatch):
    monkeypatch.setattr(counting, "LONG_FILE", 3)
    rows = [(1, n, "a b a") for n in range(3)] + [(2, n, "a c") for n in range(5)] + [(9, 1, "of no document")]
    lines = spark.createDataFrame(rows + rows[::2], "file_id long, line_no long, text string")
    docs = spark.createDataFrame([(1, "short"), (2, "long")], "file_id long, doc_id string")
    found = counting.file_token_counts(lines, letter_tokens, docs)
    assert sorted((r.doc_id, r.token, r.n, r.first_line) for r in found.collect()) == [
        ("long", "a", 5, 0), ("long", "c", 5, 0), ("short", "a", 6, 0), ("short", "b", 3, 0),
    ]
