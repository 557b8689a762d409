"""Whole-word and consuming substring matching against a plain-Python statement."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexitally.functions.keywords import DEFAULT_KEYWORDS, KeywordListError, first_broken_rule, normalize_keywords
from lexitally.functions.matching import (
    consume_one,
    python_substring_counts,
    python_word_counts,
    substring_hits,
    word_counts,
)

K = DEFAULT_KEYWORDS

# (text, whole-word counts, substring counts) for education, politics, sports, agriculture.
CASES = [
    ("Education, EDUCATION; education.", [3, 0, 0, 0], [3, 0, 0, 0]),
    ("educational transports", [0, 0, 0, 0], [1, 0, 1, 0]),
    ('<a href="/wiki/State_politics">politics</a>', [0, 2, 0, 0], [0, 2, 0, 0]),
    ("us%2Fpolitics%2F24", [0, 0, 0, 0], [0, 1, 0, 0]),
    ("sports2sports", [0, 0, 2, 0], [0, 0, 2, 0]),
    ("ésports", [0, 0, 1, 0], [0, 0, 1, 0]),
    ("sportssports", [0, 0, 0, 0], [0, 0, 2, 0]),
    ("sportsports", [0, 0, 0, 0], [0, 0, 1, 0]),
    ("politicsports", [0, 0, 0, 0], [0, 1, 0, 0]),
    ("agricultureducation", [0, 0, 0, 0], [1, 0, 0, 0]),
    ("spsportsorts", [0, 0, 0, 0], [0, 0, 2, 0]),
    ("spoeducationrts", [0, 0, 0, 0], [1, 0, 1, 0]),
    ("edusportscation", [0, 0, 0, 0], [0, 0, 1, 0]),
    ("sposportsrtsportss", [0, 0, 0, 0], [0, 0, 2, 0]),
    ("POLİTİCS", [0, 0, 0, 0], [0, 0, 0, 0]),
    ("edu cation", [0, 0, 0, 0], [0, 0, 0, 0]),
    ("agri-culture", [0, 0, 0, 0], [0, 0, 0, 0]),
    ("", [0, 0, 0, 0], [0, 0, 0, 0]),
    (None, [0, 0, 0, 0], [0, 0, 0, 0]),
    # Kelvin sign and long s are not ASCII letters, a BOM is not a letter either.
    ("Ksports spoſts ﻿sports", [0, 0, 2, 0], [0, 0, 2, 0]),
]


def test_python_statement_matches_cases():
    for text, word, sub in CASES:
        assert python_word_counts(text, K) == word, text
        assert python_substring_counts(text, K) == sub, text


def test_word_counts_match_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "id int, text string")
    rows = df.select("id", word_counts("text", K).alias("w")).collect()
    for r in rows:
        _, word, _ = CASES[r["id"]]
        assert list(r["w"]) == word, CASES[r["id"]][0]


def test_batched_substring_hits_match_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "id int, text string")
    got = {}
    for r in substring_hits(df, ["id"], "text", [K]).collect():
        got.setdefault(r["id"], [0] * len(K))[r["k"]] = r["n"]
    for i, (text, _, sub) in enumerate(CASES):
        assert got.get(i, [0] * len(K)) == sub, text


def naive_consume(token, k):
    n = 0
    while k in token:
        j = token.index(k)
        token = token[:j] + token[j + len(k):]
        n += 1
    return token, n


fragments = st.sampled_from(["sp", "or", "ts", "sports", "s", "edu", "cation", "a", "ab", "aba", "x", "-"])


@settings(max_examples=400, deadline=None)
@given(st.lists(fragments, max_size=12), st.sampled_from(["sports", "aba", "ab", "education", "ss"]))
def test_fast_consume_equals_leftmost_deletion(parts, k):
    token = "".join(parts)
    assert consume_one(token, k) == naive_consume(token, k)


def test_substring_hits_equal_python_on_spliced_text(spark):
    # Made-up lines of keyword fragments, so that deletions splice new matches.
    rnd = random.Random(8)
    parts = ["sp", "or", "ts", "sports", "s", "edu", "cation", "politic", "agri", "culture", "a", "x", " ", "\n"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 14))) for _ in range(3000)]
    lists = [K, ["s", "ports"], ["aba", "a"]]
    got = {}
    for r in substring_hits(spark.createDataFrame([*enumerate(texts)], "id int, text string"), ["id"], "text", lists).collect():
        got[r["id"], r["list"], r["k"]] = r["n"]
    want = {(i, li, k): n for i, t in enumerate(texts) for li, ks in enumerate(lists) for k, n in enumerate(python_substring_counts(t, ks)) if n}
    assert got == want


def test_keyword_list_rules():
    assert first_broken_rule(["a", None], "word") == "null_or_empty"
    assert first_broken_rule([" a"], "substring") == "whitespace"
    assert first_broken_rule(["Sports", "sports"], "both") == "duplicate"
    assert first_broken_rule(["covid19"], "word") == "non_letter"
    assert first_broken_rule(["covid19"], "substring") is None
    assert first_broken_rule(["agri-culture"], "substring") == "separator"
    assert normalize_keywords(["Education", "SPORTS"]) == ("education", "sports")
    try:
        normalize_keywords([], "word")
    except KeywordListError as e:
        assert e.reason == "null_or_empty"
    else:
        raise AssertionError("an empty list must be rejected")


def test_text_is_searched_once_for_all_keywords(spark):
    """A text drawn anew at every look at it would now and then hold both words, or neither."""
    drawn = F.when(F.rand(3) < 0.5, "sports").otherwise("politics")
    counts = spark.range(200).select(word_counts(drawn, ["politics", "sports"]).alias("n"))
    assert {tuple(row.n) for row in counts.collect()} == {(0, 1), (1, 0)}


def test_lists_without_a_keyword_in_the_line_are_not_counted(spark):
    """Counting ends in an explode; a list that the line does not concern adds nothing to it."""
    lines = spark.createDataFrame([(1, "sports ésports"), (2, "musicians, spsportsorts")], "id int, text string")
    found = substring_hits(lines, ["id"], "text", [["sports"], ["é", "sport"], ["music", "sports"], ["travel"]])
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0, 2), (1, 1, 0, 1), (1, 1, 1, 2), (1, 2, 1, 2), (2, 0, 0, 2), (2, 1, 1, 1), (2, 2, 0, 1), (2, 2, 1, 2)]
