"""Winners, signatures and histograms on a small corpus with ties and split documents."""

from lexitally.functions.keywords import DEFAULT_KEYWORDS
from lexitally.operators.counting import keyword_counts
from lexitally.operators.ranking import (
    dominant_histogram,
    dominant_keyword,
    dominant_margin,
    keyword_profile,
    rank_signature,
    signature_histogram,
)

ROWS = [
    ("d1", "education education sports"),
    ("d2", "education education politics"),
    ("d3", "sports politics"),
    ("d4", "nothing relevant"),
    ("d5", "sports sports sports"),
    ("d5", "agriculture politics politics"),
    ("d6", "educational educational transports"),
    ("d7", None),
]


def corpus(spark):
    return spark.createDataFrame(ROWS, "doc_id string, text string")


def test_dominant_report(spark):
    counts = keyword_counts(corpus(spark), "doc_id", "text", DEFAULT_KEYWORDS, "word")
    dom = {r["doc_id"]: (r["keyword"], r["n"]) for r in dominant_keyword(counts).collect()}
    assert dom == {
        "d1": ("education", 2),
        "d2": ("education", 2),
        "d3": ("politics", 1),
        "d5": ("sports", 3),
    }
    hist = {r["keyword"]: r["n_docs"] for r in dominant_histogram(dominant_keyword(counts)).collect()}
    assert hist == {"education": 2, "politics": 1, "sports": 1}


def test_same_rank_report(spark):
    counts = keyword_counts(corpus(spark), "doc_id", "text", DEFAULT_KEYWORDS, "substring")
    sigs = {r["doc_id"]: list(r["signature"]) for r in rank_signature(counts).collect()}
    assert sigs == {
        "d1": ["sports", "education"],
        "d2": ["politics", "education"],
        "d3": ["sports"],
        "d5": ["agriculture", "politics", "sports"],
        "d6": ["sports", "education"],
    }
    hist = {tuple(r["signature"]): r["n_docs"] for r in signature_histogram(rank_signature(counts)).collect()}
    assert hist == {
        ("agriculture", "politics", "sports"): 1,
        ("politics", "education"): 1,
        ("sports",): 1,
        ("sports", "education"): 2,
    }
    keep = {r["doc_id"]: list(r["signature"]) for r in rank_signature(counts, ties="keep").collect()}
    assert keep["d3"] == ["politics", "sports"]


def test_profile_and_margin(spark):
    counts = keyword_counts(corpus(spark), "doc_id", "text", DEFAULT_KEYWORDS, "substring")
    prof = {r["doc_id"]: [(p["keyword"], p["n"]) for p in r["profile"]] for r in keyword_profile(counts).collect()}
    assert prof["d6"] == [("education", 2), ("sports", 1)]
    words = keyword_counts(corpus(spark), "doc_id", "text", DEFAULT_KEYWORDS, "word")
    m = {r["doc_id"]: r for r in dominant_margin(words).collect()}
    assert (m["d3"]["winner"], m["d3"]["runner_up"], m["d3"]["margin"]) == ("politics", "sports", 0)
    assert m["d5"]["runner_up"] == "politics" and m["d5"]["margin"] == 1
    assert m["d1"]["runner_up"] == "sports"


def test_results_do_not_depend_on_partitioning(spark):
    df = corpus(spark)
    a = keyword_counts(df, "doc_id", "text", DEFAULT_KEYWORDS, "word")
    b = keyword_counts(df.repartition(7), "doc_id", "text", DEFAULT_KEYWORDS, "word")
    assert sorted(a.collect()) == sorted(b.collect())


def test_histograms_sum_to_documents_with_hits(spark):
    for mode, hist_of in (
        ("word", lambda c: dominant_histogram(dominant_keyword(c))),
        ("substring", lambda c: signature_histogram(rank_signature(c))),
    ):
        counts = keyword_counts(corpus(spark), "doc_id", "text", DEFAULT_KEYWORDS, mode)
        docs = counts.select("doc_id").distinct().count()
        assert sum(r["n_docs"] for r in hist_of(counts).collect()) == docs


def test_splitting_lines_keeps_word_counts(spark):
    whole = [(d, t) for d, t in ROWS if t is not None]
    split = [(d, piece) for d, t in whole for piece in t.split(" ")]
    a = keyword_counts(spark.createDataFrame(whole, "doc_id string, text string"), "doc_id", "text", DEFAULT_KEYWORDS)
    b = keyword_counts(spark.createDataFrame(split, "doc_id string, text string"), "doc_id", "text", DEFAULT_KEYWORDS)
    assert sorted(a.collect()) == sorted(b.collect())


def test_token_operators_compose_to_the_fused_counts(spark):
    from lexitally.operators.tokens import (
        match_substrings,
        match_words,
        sum_hits,
        tokenize_letters,
        tokenize_whitespace,
    )

    df = corpus(spark)
    words = sum_hits(match_words(tokenize_letters(df), DEFAULT_KEYWORDS))
    subs = sum_hits(match_substrings(tokenize_whitespace(df), DEFAULT_KEYWORDS))
    assert sorted(words.collect()) == sorted(keyword_counts(df, "doc_id", "text", DEFAULT_KEYWORDS).collect())
    assert sorted(subs.collect()) == sorted(
        keyword_counts(df, "doc_id", "text", DEFAULT_KEYWORDS, "substring").collect()
    )


def test_report_operators_on_the_small_corpus(spark):
    from lexitally.operators.reports import dominant_report, same_rank_report

    df = corpus(spark)
    assert {r["keyword"]: r["n_docs"] for r in dominant_report(df).collect()} == {
        "education": 2, "politics": 1, "sports": 1,
    }
    assert {tuple(r["signature"]): r["n_docs"] for r in same_rank_report(df).collect()} == {
        ("agriculture", "politics", "sports"): 1,
        ("politics", "education"): 1,
        ("sports",): 1,
        ("sports", "education"): 2,
    }
