"""Saved stage text: parsing dirty lines, and writing then reading back."""

import pytest

from lexitally.functions.keywords import DEFAULT_KEYWORDS
from lexitally.operators.counting import keyword_counts
from lexitally.operators.ranking import signature_histogram
from lexitally.sources.stage_text import parse_counts, parse_histograms, parse_profiles, parse_winners

SCHEMA = "run_id bigint, stage string, part_file string, line_no bigint, line string"


def lines(spark, stage, texts):
    return spark.createDataFrame([(1, stage, "part-r-00000", i + 1, t) for i, t in enumerate(texts)], SCHEMA)


def test_parse_counts(spark):
    sl = lines(spark, "counts", [
        "/in/New York/education\t2\r",
        "/in/a+b/x/sports\t 7 ",
        "/in/d/politics\t3x",
        "/in/d/politics\t99999999999",
        "/in/d/politics\t0",
        "no tab here",
        "",
        "/in/d/education\t4",
        "/in/d/education\t5",
    ])
    p = parse_counts(sl)
    got = sorted((r["doc_id"], r["keyword"], r["n"]) for r in p.good.collect())
    assert got == [("/in/New York", "education", 2), ("/in/a+b/x", "sports", 7), ("/in/d", "education", 5)]
    assert p.bad.count() == 4


def test_parse_winners_profiles_histograms(spark):
    w = parse_winners(lines(spark, "winners", ["education-2\teducation-2", "sports2\tx", "politics-x\tpolitics-x"]))
    assert [(r["keyword"], r["n"]) for r in w.good.collect()] == [("education", 2)]
    assert w.bad.count() == 2
    p = parse_profiles(lines(spark, "profiles", [
        "/in/d1\teducation-2,sports-1,,", "/in/d2\tsports-1,,politics-3,\r", "/in/d3\tsports-x,",
    ]))
    got = sorted((r["doc_id"], r["keyword"], r["n"]) for r in p.good.collect())
    assert got == [("/in/d1", "education", 2), ("/in/d1", "sports", 1), ("/in/d2", "politics", 3), ("/in/d2", "sports", 1)]
    assert p.bad.count() == 1
    h = parse_histograms(lines(spark, "signature_histogram", ["sports,education,\t2", "sports,\t1", "x\ty"]))
    got = sorted((tuple(r["signature"]), r["n_docs"]) for r in h.good.collect())
    assert got == [(("sports",), 1), (("sports", "education"), 2)]


@pytest.fixture
def text_dir(tmp_path):
    # Small made-up documents; one file name holds a space, one a plus sign.
    (tmp_path / "d1").write_text("education education sports\n")
    (tmp_path / "New York").write_text("education education politics\n")
    (tmp_path / "a+b").write_text("sports politics\n")
    (tmp_path / "d5").write_text("sports sports sports\r\nagriculture politics politics\n")
    (tmp_path / "_hidden").write_text("education\n")
    return str(tmp_path)


def test_counts_text_round_trip(spark):
    df = spark.createDataFrame([("/in/x y", "sports sports education")], "doc_id string, text string")
    counts = keyword_counts(df, "doc_id", "text", DEFAULT_KEYWORDS)
    from lexitally.sources.stage_text import counts_lines

    texts = [r["line"] for r in counts_lines(counts).collect()]
    back = parse_counts(lines(spark, "counts", texts)).good
    assert sorted((r["doc_id"], r["keyword"], r["n"]) for r in back.collect()) == sorted(
        (r["doc_id"], r["keyword"], r["n"]) for r in counts.collect()
    )


def test_write_and_read_every_stage(spark, scratch):
    from lexitally.operators.ranking import dominant_histogram, dominant_keyword, keyword_profile, rank_signature
    from lexitally.sources.stage_text import read_stage, write_stage

    # Made-up documents with spaces and '+' in their names.
    df = spark.createDataFrame(
        [("/in/New York", "sports sports education"), ("/in/a+b", "politics"), ("/in/c", "sportsports education")],
        "doc_id string, text string",
    )
    words = keyword_counts(df, "doc_id", "text", DEFAULT_KEYWORDS)
    subs = keyword_counts(df, "doc_id", "text", DEFAULT_KEYWORDS, "substring")
    dom = dominant_keyword(words)
    stages = {
        "counts": words,
        "winners": dom,
        "profiles": keyword_profile(subs),
        "winner_histogram": dominant_histogram(dom),
        "signature_histogram": signature_histogram(rank_signature(subs)),
    }
    for kind, rows in stages.items():
        write_stage(rows, f"{scratch}/{kind}", kind)
        back = read_stage(spark, f"{scratch}/{kind}", kind)
        assert back.bad.count() == 0, kind
    got = sorted(tuple(r)[1:] for r in read_stage(spark, f"{scratch}/counts", "counts").good.collect())
    assert got == sorted(tuple(r) for r in words.collect())
    prof = sorted(tuple(r)[1:] for r in read_stage(spark, f"{scratch}/profiles", "profiles").good.collect())
    assert prof == sorted(tuple(r) for r in subs.collect())
    w = sorted((r["keyword"], r["n"]) for r in read_stage(spark, f"{scratch}/winners", "winners").good.collect())
    assert w == sorted((r["keyword"], r["n"]) for r in dom.collect())
    h = {r["signature"][0]: r["n_docs"] for r in read_stage(spark, f"{scratch}/winner_histogram", "winner_histogram").good.collect()}
    assert h == {r["keyword"]: r["n_docs"] for r in dominant_histogram(dom).collect()}
    with pytest.raises(Exception):
        write_stage(words, f"{scratch}/counts", "counts")


def test_winner_labels_have_no_comma(spark):
    from lexitally.sources.stage_text import histogram_lines

    rows = histogram_lines(spark.createDataFrame([("sports", 2)], "keyword string, n_docs long"), "winner_histogram").collect()
    assert [tuple(r) for r in rows] == [("winner_histogram", "sports", "sports\t2")]


def test_every_stage_keeps_counts_beyond_32_bits(spark, scratch):
    from lexitally.sources.stage_text import read_stage, write_stage

    large = 3_000_000_000
    rows = {
        "counts": ("doc_id string, keyword string, n long", ("/d", "sports", large)),
        "winners": ("doc_id string, keyword string, n long", ("/d", "sports", large)),
        "profiles": ("doc_id string, profile array<struct<keyword: string, n: long>>", ("/d", [("sports", large)])),
        "winner_histogram": ("keyword string, n_docs long", ("sports", large)),
        "signature_histogram": ("signature array<string>, n_docs long", (["sports"], large)),
    }
    for kind, (schema, row) in rows.items():
        write_stage(spark.createDataFrame([row], schema), f"{scratch}/{kind}", kind)
        back = read_stage(spark, f"{scratch}/{kind}", kind)
        assert back.bad.count() == 0
        assert back.good.first()[-1] == large
