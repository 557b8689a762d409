"""Substring keyword lists answered from the stored token index."""

from datetime import datetime

import pytest

from lexitally.functions.matching import python_substring_counts
from lexitally.plans.substring_index import build_token_index, list_counts
from lexitally.sources.store import current_files

LISTS = [(1, ["aba", "b"]), (2, ["b", "aba"]), (3, ["sport", "é"])]
# Made-up lines whose hits depend on overlaps, deletions, case and copies.
TEXTS = {
    1: ["ababa Transports\tÉté", "aba  aba abababa", None, ""],
    2: ["spsportort sport", "spsportort sport", "\ufeffb"],
    3: ["nothing here", "x" * 50_000 + "aba"],
}


@pytest.fixture(scope="module")
def index(spark):
    from lexitally.session import scratch_dir

    now = datetime(2026, 1, 1)
    files = spark.createDataFrame(
        [(i, f"/in/{i}.txt", 1, False, "/in", "/in", f"{i}.txt", now) for i in TEXTS],
        "file_id bigint, path string, version int, deleted boolean, root string, dir string, name string, arrived_at timestamp",
    )
    rows = [(i, n, text) for i, texts in TEXTS.items() for n, text in enumerate(texts)]
    lines = spark.createDataFrame(rows + rows[:3], "file_id bigint, line_no bigint, text string")
    path = scratch_dir(spark, "index")
    build_token_index(files, lines, path)
    return path, dict(current_files(files).select("file_id", "doc_id").collect())


def test_equals_counting_in_the_text(spark, index):
    path, ids = index
    expected = {
        (set_id, ids[i], keyword, sum(python_substring_counts(t, keywords)[k] for t in texts))
        for set_id, keywords in LISTS
        for i, texts in TEXTS.items()
        for k, keyword in enumerate(keywords)
    }
    found = {tuple(row) for row in list_counts(spark, path, LISTS).collect()}
    assert found == {row for row in expected if row[3]}


def test_only_parts_with_matching_tokens_are_read(spark, index):
    found = list_counts(spark, index[0], [(1, ["sport"])])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan


def test_no_lists(spark, index):
    assert list_counts(spark, index[0], []).collect() == []


def test_paths_stand_once_for_each_document(spark, index):
    assert "doc_id" not in spark.read.parquet(f"{index[0]}/tokens").columns
    assert {tuple(row) for row in spark.read.parquet(f"{index[0]}/documents").collect()} == set(index[1].items())
