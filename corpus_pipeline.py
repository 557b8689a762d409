"""From raw documents to token ids: quality, near-duplicates, benchmark leaks, personal data, encoding.

Every stage takes ``(spark, docs, folder)`` and returns documents for the next one;
all but the last keep the columns of ``documents``.  ``folder`` holds the tables that
a stage reads beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm import byte_bpe, personal_data, phrase_index, quality, queries, simhash
from lexitally.llm.common import stored, table, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    model = queries.train_on_labels(spark, folder, docs)
    return docs.where(quality.quality_score(spark, F.col("text"), model) >= queries.GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return phrase_index.drop_leaks(docs, table(spark, folder, "benchmark"), queries.LEAK_WORDS)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, lang, source, token_ids`` of every document."""
    bpe = byte_bpe.BpeColumns(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "lang", "source", bpe.encode(F.col("text")).alias("token_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("personal data", redact),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``, each written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
