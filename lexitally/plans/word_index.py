"""A stored index of the corpus's words, which answers any keyword list without reading text again.

An index folder holds two Parquet tables:

* ``words``: ``token, file_id, n, first_line`` for every word of every document, sorted by
  token over all files, so that a search skips files and row groups without its keywords;
* ``documents``: ``file_id, doc_id, n_words`` of every document with a word.  Paths are long, so they stand only here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.keywords import WORD_MODES
from lexitally.functions.matching import letter_tokens
from lexitally.operators.counting import file_token_counts
from lexitally.plans.versions import valid_lists
from lexitally.session import scratch_dir
from lexitally.sources.store import Store, current_files

WORDS_SCHEMA = "token string, file_id bigint, n bigint, first_line bigint"
DOCUMENTS_SCHEMA = "file_id bigint, doc_id string, n_words bigint"


def build_index(files: DataFrame, lines: DataFrame, path: str) -> None:
    """Write the index of the corpus to the new folder ``path``."""
    spark, docs = files.sparkSession, current_files(files).select("file_id", "doc_id")
    # Counted once: dealing out by range looks at its input twice.
    file_token_counts(lines, letter_tokens, docs.select("file_id").distinct()).write.parquet(f"{path}/counted")
    counts = spark.read.schema(WORDS_SCHEMA).parquet(f"{path}/counted")
    # A word of very many documents is split by document.
    counts.repartitionByRange("token", "file_id").sortWithinPartitions("token", "file_id").write.parquet(f"{path}/words")
    sizes = counts.groupBy("file_id").agg(F.sum("n").alias("n_words"))
    sizes.join(docs, "file_id").select("file_id", "doc_id", "n_words").write.parquet(f"{path}/documents")


def search_lists(spark: SparkSession, path: str, lists: list[tuple[int, list[str]]]) -> DataFrame:
    """``set_id, doc_id, matched, first_line, score`` of all documents that hold a keyword of a list.

    ``score`` adds ``(n / w) * ln(D / d)`` for each keyword found: its part of the document's
    ``w`` words, weighted by how few of the ``D`` documents hold it.
    """
    words = spark.read.schema(WORDS_SCHEMA).parquet(f"{path}/words")
    sizes = spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    members = spark.createDataFrame(sorted({(i, k) for i, ks in lists for k in ks}), "set_id bigint, token string")
    # The filter reaches the file scan; a join's keys would not.
    hits = words.where(F.col("token").isin(sorted({k for _, ks in lists for k in ks})))
    hits = hits.join(sizes, "file_id")
    held = hits.groupBy("token").agg(F.count("*").alias("d"))
    n_docs = sizes.agg(F.count("*").alias("n_docs"))  # one row
    weight = held.crossJoin(n_docs).select("token", F.ln(F.col("n_docs") / F.col("d")).alias("weight"))
    rated = hits.join(weight, "token").select(
        "token", "doc_id", "first_line", (F.col("n") / F.col("n_words") * F.col("weight")).alias("score")
    )
    return rated.join(members, "token").groupBy("set_id", "doc_id").agg(
        F.count("*").cast("int").alias("matched"), F.min("first_line").alias("first_line"), F.sum("score").alias("score")
    )


def keyword_list_search(spark: SparkSession, store_dir: str, index_dir: str | None = None) -> DataFrame:
    """Index the corpus, then find and score the documents of every valid word list."""
    s, path = Store(spark, store_dir), index_dir or scratch_dir(spark, "word-index")
    build_index(s.files, s.lines, path)
    return search_lists(spark, path, valid_lists(s.keyword_sets, WORD_MODES))
