"""The operators of this package applied to whole tables of a folder.

Each function takes ``(spark, folder)`` and returns one row per document, page or
hit; texts and ids are condensed to digests so that results are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm import (
    byte_bpe,
    language_model,
    licenses,
    personal_data,
    phrase_index,
    quality,
    simhash,
    token_counts,
    token_files,
    url_filter,
    vector_search,
)
from lexitally.llm.common import table, tokenizer_file
from lexitally.session import scratch_dir

#: Longest context, in tokens, that a document may fill.
CONTEXT_TOKENS = 1024
#: Id behind each document's last token.
END_ID = 2
#: SimHash near-duplicates: words of a shingle and bits that may differ.
SHINGLE_WORDS, MAX_BITS = 3, 2
#: Consecutive words that a document may not share with the benchmark.
LEAK_WORDS = 10
#: Score from which a document is of good quality.
GOOD = 0.3
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it overfills the context."""
    text = F.coalesce("text", F.lit(""))
    counted = table(spark, folder, "documents").select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.token_count(spark, F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.select("*", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    leaks = phrase_index.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"), LEAK_WORDS)
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written to shards, and what the shards hold when read back."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in every document: doc_id, scope, license_id, n."""
    return licenses.find_licenses(table(spark, folder, "documents"), licenses.known_licenses(spark))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the character models."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the certain spans, and all spans as text."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    names = F.array(*map(F.lit, personal_data.FORMATS))

    def listed(spans: Column) -> Column:
        line = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(line, ",")

    def counted(k: int) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == k)).cast("long")

    certain = F.filter("spans", lambda s: ~s["added"])
    counts = [counted(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.FORMATS)]
    return found.select("doc_id", "spans", certain.alias("certain")).select(
        "doc_id", *counts, F.sha2(listed(F.col("certain")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def train_on_labels(spark: SparkSession, folder: str, docs: DataFrame) -> quality.ByteCnn:
    """The quality network, fitted to labels of documents that are not held out."""
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return quality.train_quality(docs, labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out of training."""
    docs = table(spark, folder, "documents")
    score = quality.quality_score(spark, F.col("text"), train_on_labels(spark, folder, docs))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.select("*", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest inner products of every hundredth vector with all others."""
    return vector_search.top_k_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, decoded again: number of tokens and digests of both."""
    bpe = byte_bpe.BpeColumns(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and perplexity of every document under a model of six sevenths of them."""
    docs = table(spark, folder, "documents")
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = language_model.train_kneser_ney(docs.where(~out))
    scored = docs.select("doc_id", out.alias("held_out"), model.score(F.col("text")).alias("s")).select("doc_id", "held_out", "s.*")
    return scored.select("*", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
