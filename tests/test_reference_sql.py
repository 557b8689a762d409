"""Spark jobs against independent DuckDB statements over the same tables (sf0.01)."""

import math
import os

import duckdb
import pytest

from lexitally.functions.keywords import DEFAULT_KEYWORDS
from lexitally.functions.matching import python_substring_counts
from lexitally.plans import (
    ordered,
    reference_sql,
    substring_index,
    versions,
    vocabulary,
    words,
)

TABLES = ["doc_files", "doc_lines", "keyword_sets", "runs", "stage_lines", "topic_labels",
          "documents", "pages", "conversations"]


def norm(v):
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if hasattr(v, "replace") and hasattr(v, "year") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_dir):
    base = os.path.join(data_dir, request.param)
    if not os.path.isdir(base):
        pytest.skip(f"{base} is missing")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con, base


def test_ordered_counts_are_all_lines_in_order(spark, duck):
    con, base = duck
    rows = ordered.ordered_word_counts(spark, base).orderBy("position").collect()
    expected = con.execute(f"SELECT position, line FROM ({reference_sql.ORDERED_WORD_COUNTS_SQL}) ORDER BY position").fetchall()
    assert [(r.position, r.line) for r in rows] == expected
    parts = [r.part for r in rows]
    assert parts == sorted(parts) and set(parts) == set(range(parts[-1] + 1)) and parts[-1] > 0
    files = {}
    for row in rows:
        files.setdefault(row.line.rsplit("/", 1)[0], set()).add(row.part)
    assert all(len(some) == 1 for some in files.values())


def test_vocabulary_sizes_are_close(spark, duck):
    con, base = duck
    exact = {row[:2]: row[2:] for row in con.execute(reference_sql.VOCABULARY_SQL).fetchall()}
    found = {(r.root, r.month): (r.docs, r.words) for r in vocabulary.vocabulary_rollup(spark, base).collect()}
    assert found.keys() == exact.keys()
    for group, (docs, words_there) in exact.items():
        assert found[group][0] == docs
        assert found[group][1] == pytest.approx(words_there, rel=0.05)


def test_hit_words_add_up_to_the_keywords_hits(spark, duck):
    con, base = duck
    rows = words.substring_hit_words(spark, base).collect()
    hits = {}
    for row in rows:
        counts = dict(zip(DEFAULT_KEYWORDS, python_substring_counts(row.word, DEFAULT_KEYWORDS), strict=True))
        assert counts[row.keyword] > 0 and row.hits % counts[row.keyword] == 0 and row.hits >= row.docs
        hits[row.keyword] = hits.get(row.keyword, 0) + row.hits
    sql = f"SELECT keyword, hits FROM ({reference_sql.KEYWORD_DOCUMENT_FREQUENCY_SQL}) WHERE mode = 'substring' AND hits > 0"
    assert hits == dict(con.execute(sql).fetchall())


def test_concordance_shows_every_hit_in_its_place(spark, duck):
    con, base = duck
    rows = words.keyword_concordance(spark, base).collect()
    texts = con.execute("SELECT DISTINCT path, line_no, text FROM doc_lines JOIN doc_files USING (file_id) WHERE text IS NOT NULL").fetchall()
    whole = {}
    for path, line_no, text in texts:
        whole.setdefault((path, line_no), []).append(text)
    counts = {}
    for row in rows:
        start, end = row.start - 1, row.start - 1 + len(row.found)
        around = (row.before, row.found, row.after)
        assert around in [(t[max(0, start - 40) : start], t[start:end], t[end : end + 40]) for t in whole[row.doc_id, row.line_no]]
        assert row.found.lower() == row.keyword
        counts[row.doc_id, row.keyword] = counts.get((row.doc_id, row.keyword), 0) + 1
    assert len({(r.doc_id, r.line_no, r.start) for r in rows}) == len(rows)
    assert counts == {row[:2]: row[2] for row in con.execute(reference_sql.WHOLE_WORD_COUNTS_SQL).fetchall()}
