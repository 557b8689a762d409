"""Physical plans: what must and must not appear at scale."""

import os

import pytest

from lexitally.plans import corpus


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_word_report_is_jvm_only_and_prunes_columns(spark, base):
    p = plan(corpus.dominant_report(spark, base))
    assert "Python" not in p
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,text:string>" in p


def test_counts_aggregate_before_the_join(spark, base):
    p = corpus.whole_word_counts(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    join_at = p.find("Join")
    agg_at = p.find("Aggregate", join_at)
    assert join_at >= 0 and agg_at > join_at, "hits must be summed per file below the join"


def test_top_k_limits_each_group_before_the_shuffle(spark, base):
    df = corpus.top_documents_per_keyword(spark, base)
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_listing_scan_reads_only_rule_columns(spark, base):
    p = plan(corpus.dominant_report(spark, base))
    listing = [line for line in p.splitlines() if "doc_files" in line and "ReadSchema" in line]
    assert listing and all("size_bytes" not in line and "codec" not in line for line in listing)


def test_scans_are_spread_only_on_request(spark):
    from lexitally.sources.store import spread

    small = spark.range(10).coalesce(1)
    assert spread(small) is small
    spark.conf.set("spark.lexitally.scanPartitions", "3")
    try:
        assert spread(small).rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset("spark.lexitally.scanPartitions")


def test_ordinary_lines_reach_python_as_null(spark):
    from lexitally.functions.matching import quick_substring_counts

    # Made-up lines; only in the last two does the order of deletions matter.
    lines = ["transports and sports, politicsports", "sports sports", "education" * 3, "spsportsorts", "sportsportsports sports"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    exact = df.select("i", quick_substring_counts(df.t, ["education", "politics", "sports"])["exact"].alias("exact"))
    assert [r.exact for r in exact.orderBy("i").collect()] == [True, False, True, False, False]


def test_plain_table_report_needs_three_shuffles(spark):
    from lexitally.operators.reports import dominant_report

    # Made-up rows; enough partitions that no spreading is added.
    cores = spark.sparkContext.defaultParallelism
    df = spark.createDataFrame([(i % 7, "sports education sports") for i in range(64)], "doc_id long, text string")
    p = plan(dominant_report(df.repartition(cores * 2)))
    shuffles = p.count("Exchange hashpartitioning")
    assert shuffles <= 3 and "Python" not in p


@pytest.mark.parametrize("job", [corpus.scan, corpus.delivery_audit])
def test_a_huge_file_is_shared_by_many_tasks(spark, base, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(job(spark, base))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_line = p.index("Exchange hashpartitioning(file_id")
    while "line_no" not in p[by_line : p.index("\n", by_line)]:
        by_line = p.index("Exchange hashpartitioning(file_id", by_line + 1)
    assert p.index("SortMergeJoin") > by_line, "lines must be dealt out anew between the join and the grouping"
    readers = [line for line in p.splitlines() if "doc_lines" in line and "text:string" in line]
    assert len(readers) == 1, "the text is read once"
