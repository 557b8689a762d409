"""Both reports for many keyword lists in one pass over the corpus.

Each line is matched once against the union of all lists' keywords; the
hits are then attributed to every list holding the keyword (word mode) or
folded per list (substring mode, where a list's order matters).  Lists stay
independent: the result for one list never depends on the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.keywords import SUBSTRING_MODES, WORD_MODES
from lexitally.functions.keywords import keyword_array
from lexitally.functions.matching import substring_hits
from lexitally.operators.counting import file_counts
from lexitally.operators.ranking import (
    dominant_histogram,
    dominant_keyword,
    rank_signature,
    signature_histogram,
)
from lexitally.plans.versions import valid_lists
from lexitally.sources.store import Store, current_files, spread


def _attach_docs(per_file: DataFrame, files: DataFrame) -> DataFrame:
    docs = current_files(files).select("file_id", "doc_id")
    return per_file.join(docs, "file_id")


def multi_set_word_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """``set_id, doc_id, keyword, n`` for every valid word-mode list."""
    s = Store(spark, store_dir)
    lists = valid_lists(s.keyword_sets, WORD_MODES)
    if not lists:
        return spark.createDataFrame([], "set_id bigint, doc_id string, keyword string, n bigint")
    every = sorted({k for _, ks in lists for k in ks})
    membership = spark.createDataFrame(
        [(sid, k) for sid, ks in lists for k in ks], "set_id bigint, keyword string"
    )
    lines = spread(s.lines.select("file_id", "line_no", "text"))
    per_file = file_counts(lines, every, "word")
    per_file = per_file.withColumn("keyword", F.element_at(keyword_array(every), F.col("k") + 1))
    per_set = per_file.join(membership, "keyword")
    return _attach_docs(per_set, s.files).select("set_id", "doc_id", "keyword", "n")


def multi_set_dominant_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """``set_id, keyword, n_docs``: the dominant report of every valid word list."""
    counts = multi_set_word_counts(spark, store_dir)
    return dominant_histogram(dominant_keyword(counts, keys=("set_id",)), keys=("set_id",))


def multi_set_substring_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """``set_id, doc_id, keyword, n`` for every valid substring-mode list."""
    s = Store(spark, store_dir)
    lists = valid_lists(s.keyword_sets, SUBSTRING_MODES)
    if not lists:
        return spark.createDataFrame([], "set_id bigint, doc_id string, keyword string, n bigint")
    names = spark.createDataFrame(
        [(i, sid, j, k) for i, (sid, ks) in enumerate(lists) for j, k in enumerate(ks)],
        "list int, set_id bigint, k int, keyword string",
    )
    lines = spread(s.lines.select("file_id", "line_no", "text"))
    hits = substring_hits(lines, ["file_id", "line_no"], "text", [ks for _, ks in lists])
    per_line = hits.groupBy("file_id", "line_no", "list", "k").agg(F.max("n").alias("n"))
    per_file = per_line.groupBy("file_id", "list", "k").agg(F.sum("n").alias("n"))
    per_set = per_file.join(names, ["list", "k"])
    return _attach_docs(per_set, s.files).select("set_id", "doc_id", "keyword", "n")


def multi_set_same_rank_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """``set_id, signature, n_docs``: the ordering report of every valid substring list."""
    counts = multi_set_substring_counts(spark, store_dir)
    return signature_histogram(rank_signature(counts, keys=("set_id",)), keys=("set_id",))
