"""A stored index of the corpus's tokens, which answers substring keyword lists without reading text again.

Substring matching looks at one white-space-delimited token at a time, so the hits of a document are
those of its different tokens, each times how often it stands there.  An index folder holds:

* ``tokens``: ``part, token, file_id, n``, sorted by token and cut into parts, one folder for each;
* ``vocabulary``: ``token, part`` for every different token and the parts that hold it;
* ``documents``: ``file_id, doc_id`` of the corpus.  Paths are long, so they stand only here.

A search matches the vocabulary, which is far smaller than the text, and then reads only the
parts in which a matching token stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.keywords import SUBSTRING_MODES, WORD_MODES
from lexitally.functions.matching import substring_hits, whitespace_tokens
from lexitally.operators.counting import file_token_counts
from lexitally.operators.ranking import dominant_histogram, dominant_keyword, rank_signature, signature_histogram
from lexitally.plans.versions import valid_lists
from lexitally.plans.word_index import DOCUMENTS_SCHEMA, WORDS_SCHEMA, build_index
from lexitally.session import scratch_dir
from lexitally.sources.store import Store, current_files

TOKENS_SCHEMA = "token string, file_id bigint, n bigint, part int"
VOCABULARY_SCHEMA = "token string, part int"


def build_token_index(files: DataFrame, lines: DataFrame, path: str) -> None:
    """Write the index of the corpus to the new folder ``path``; Spark sizes the parts."""
    spark = files.sparkSession
    current_files(files).select("file_id", "doc_id").write.parquet(f"{path}/documents")
    docs = spark.read.schema("file_id bigint, doc_id string").parquet(f"{path}/documents")
    # Counted once: dealing out by range looks at its input twice.
    found = file_token_counts(lines, whitespace_tokens, docs.select("file_id").distinct())
    found.drop("first_line").write.parquet(f"{path}/counted")
    counts = spark.read.schema("token string, file_id bigint, n bigint").parquet(f"{path}/counted")
    # A token of very many documents is split by document.
    dealt = counts.repartitionByRange("token", "file_id").withColumn("part", F.spark_partition_id())
    dealt.sortWithinPartitions("part", "token", "file_id").write.partitionBy("part").parquet(f"{path}/tokens")
    read_tokens(spark, path).select("token", "part").distinct().write.parquet(f"{path}/vocabulary")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``token, file_id, n, part`` of an index."""
    return spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens")


def list_counts(spark: SparkSession, path: str, lists: list[tuple[int, list[str]]]) -> DataFrame:
    """``set_id, doc_id, keyword, n``: consuming substring hits of every keyword list.

    Equals counting in the text.  Keywords are lower-case and hold no white space.
    """
    names = spark.createDataFrame(
        [(i, set_id, k, word) for i, (set_id, words) in enumerate(lists) for k, word in enumerate(words)],
        "list int, set_id bigint, k int, keyword string",
    )
    if not lists:
        return names.select("set_id", F.lit("").alias("doc_id"), "keyword", F.lit(0).cast("bigint").alias("n"))
    vocabulary = spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
    hits = substring_hits(vocabulary, ["token", "part"], "token", [words for _, words in lists])
    # Saved, so that the join knows its size and need not match the vocabulary twice.
    place = scratch_dir(spark, "matching-tokens")
    hits.select("token", "part", "list", "k", F.col("n").alias("hits")).write.parquet(place)
    matching = spark.read.schema("token string, part int, list int, k int, hits bigint").parquet(place).where("hits > 0")
    found = read_tokens(spark, path).join(matching, ["part", "token"])
    summed = found.groupBy("file_id", "list", "k").agg(F.sum(F.col("n") * F.col("hits")).alias("n"))
    docs = spark.read.schema("file_id bigint, doc_id string").parquet(f"{path}/documents")
    return summed.join(docs, "file_id").join(names, ["list", "k"]).select("set_id", "doc_id", "keyword", "n")


def indexed_same_rank_reports(spark: SparkSession, store_dir: str, index_dir: str | None = None) -> DataFrame:
    """``set_id, signature, n_docs``: index the corpus, then the ordering report of every valid substring list."""
    s, path = Store(spark, store_dir), index_dir or scratch_dir(spark, "token-index")
    build_token_index(s.files, s.lines, path)
    counts = list_counts(spark, path, valid_lists(s.keyword_sets, SUBSTRING_MODES))
    return signature_histogram(rank_signature(counts, keys=("set_id",)), keys=("set_id",))


def indexed_dominant_reports(spark: SparkSession, store_dir: str, index_dir: str | None = None) -> DataFrame:
    """``set_id, keyword, n_docs``: index the words, then the dominant report of every valid word list."""
    s, path = Store(spark, store_dir), index_dir or scratch_dir(spark, "word-index")
    build_index(s.files, s.lines, path)
    lists = valid_lists(s.keyword_sets, WORD_MODES)
    members = spark.createDataFrame([(i, k) for i, ks in lists for k in ks], "set_id bigint, keyword string")
    words = spark.read.schema(WORDS_SCHEMA).parquet(f"{path}/words")
    # The filter reaches the file scan; a join's keys would not.
    held = words.where(F.col("token").isin(sorted({k for _, ks in lists for k in ks})))
    docs = spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{path}/documents").select("file_id", "doc_id")
    counts = held.join(docs, "file_id").select(F.col("token").alias("keyword"), "doc_id", "n").join(members, "keyword")
    return dominant_histogram(dominant_keyword(counts, keys=("set_id",)), keys=("set_id",))
