"""Reports over the current corpus of a document store.

Every function here takes ``(spark, store_dir)``, reads the store tables
with declared schemas, and returns a lazy DataFrame: nothing is collected.
Unless a function says otherwise it uses the default keyword list, word
matching for winners and substring matching for orderings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.keywords import DEFAULT_KEYWORDS
from lexitally.functions.matching import letter_token_count, letter_tokens, whitespace_tokens, word_counts
from lexitally.operators.counting import corpus_counts, token_counts
from lexitally.operators.ranking import (
    dominant_histogram,
    dominant_keyword,
    dominant_margin,
    keyword_profile,
    rank_signature,
    signature_histogram,
    tie_details,
)
from lexitally.session import scratch_dir
from lexitally.sources.store import (
    Store,
    corpus_lines,
    corpus_scan,
    current_files,
    ignored_line_counts,
    redelivery_audit,
    skipped_files,
    spread,
    strip_first_line_bom,
)


def _store(spark: SparkSession, store_dir: str) -> Store:
    return Store(spark, store_dir)


def word_counts_of(store: Store, keywords: Sequence[str] = DEFAULT_KEYWORDS, extra=()) -> DataFrame:
    return corpus_counts(store.files, store.lines, keywords, "word", extra)


def substring_counts_of(store: Store, keywords: Sequence[str] = DEFAULT_KEYWORDS, extra=()) -> DataFrame:
    return corpus_counts(store.files, store.lines, keywords, "substring", extra)


def _keyword_frame(spark: SparkSession, keywords: Sequence[str]) -> DataFrame:
    """The keyword list as a tiny local table (its size is the list's length)."""
    return spark.createDataFrame([(k,) for k in keywords], "keyword string")


# ---------------------------------------------------------------- the corpus


def scan(spark: SparkSession, store_dir: str, report_dir: str | None = None) -> DataFrame:
    """One row per physical line of the corpus (see ``corpus_scan``).

    What it ignores is counted and saved as one row of JSON in ``report_dir``, by default a new
    folder in the shared one.
    """
    s = _store(spark, store_dir)
    ignored_line_counts(s.files, s.lines).coalesce(1).write.json(report_dir or scratch_dir(spark, "ignored-lines"))
    return corpus_scan(s.files, s.lines)


def skipped_file_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every listed file version the corpus leaves out, with the reason."""
    return skipped_files(_store(spark, store_dir).files)


def delivery_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Re-delivered rows, unreadable lines and unlisted files per ``file_id``."""
    s = _store(spark, store_dir)
    return redelivery_audit(s.files, s.lines)


# ---------------------------------------------------------------- counts


def whole_word_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """``doc_id, keyword, n``: whole-word hits per document."""
    return word_counts_of(_store(spark, store_dir))


def consuming_substring_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """``doc_id, keyword, n``: consuming substring hits per document."""
    return substring_counts_of(_store(spark, store_dir))


def letter_token_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """``doc_id, token, n``: every lower-cased ASCII letter run per document."""
    s = _store(spark, store_dir)
    return token_counts(s.files, s.lines, letter_tokens).drop("first_line")


def whitespace_token_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """``doc_id, token, n``: lower-cased white-space tokens, punctuation kept."""
    s = _store(spark, store_dir)
    return token_counts(s.files, strip_first_line_bom(s.lines), whitespace_tokens).drop("first_line")


def line_statistics(spark: SparkSession, store_dir: str) -> DataFrame:
    """Lines, unreadable lines, characters, letter tokens and keyword hits per document.

    Per-line figures are computed where the line is; copies are removed on
    those few numbers, never on the text.
    """
    s = _store(spark, store_dir)
    hits = F.aggregate(word_counts("text", DEFAULT_KEYWORDS), F.lit(0).cast("bigint"), lambda a, b: a + b)
    per_line = spread(s.lines.select("file_id", "line_no", "text")).select(
        "file_id",
        "line_no",
        F.col("text").isNull().cast("long").alias("null_line"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"),
        letter_token_count("text").alias("tokens"),
        hits.alias("hits"),
    ).groupBy("file_id", "line_no").agg(
        F.max("null_line").alias("null_line"),
        F.max("chars").alias("chars"),
        F.max("tokens").alias("tokens"),
        F.max("hits").alias("hits"),
    )
    per_file = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("null_line").alias("null_lines"),
        F.sum("chars").alias("chars"),
        F.sum("tokens").alias("letter_tokens"),
        F.sum("hits").alias("word_hits"),
    )
    docs = current_files(s.files).select("file_id", "doc_id")
    return per_file.join(docs, "file_id").select(
        "doc_id", "file_id", "lines", "null_lines", "chars", "letter_tokens", "word_hits"
    )


def keyword_density(spark: SparkSession, store_dir: str) -> DataFrame:
    """Keyword hits per thousand letter tokens, per document with a token."""
    stats = line_statistics(spark, store_dir).where(F.col("letter_tokens") > 0)
    return stats.select(
        "doc_id",
        F.col("letter_tokens").alias("tokens"),
        F.col("word_hits").alias("hits"),
        (F.lit(1000.0) * F.col("word_hits") / F.col("letter_tokens")).alias("per_thousand"),
    )


# ---------------------------------------------------------------- winners


def dominant(spark: SparkSession, store_dir: str) -> DataFrame:
    """``doc_id, keyword, n``: each document's most frequent keyword."""
    return dominant_keyword(word_counts_of(_store(spark, store_dir)))


def dominant_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """``keyword, n_docs``: documents won by each keyword (whole words)."""
    return dominant_histogram(dominant(spark, store_dir))


def margin_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Winner, runner-up and their gap per document."""
    return dominant_margin(word_counts_of(_store(spark, store_dir)))


def monthly_dominant_histogram(spark: SparkSession, store_dir: str) -> DataFrame:
    """``month, keyword, n_docs`` by the month the current version was written."""
    counts = word_counts_of(_store(spark, store_dir), extra=("modified_at",)).withColumn(
        "month", F.date_format("modified_at", "yyyy-MM")
    )
    return dominant_histogram(dominant_keyword(counts, keys=("month",)), keys=("month",))


def directory_dominant_histogram(spark: SparkSession, store_dir: str) -> DataFrame:
    """``root, keyword, n_docs``: the dominant histogram per collection."""
    counts = word_counts_of(_store(spark, store_dir), extra=("root",))
    return dominant_histogram(dominant_keyword(counts, keys=("root",)), keys=("root",))


def directory_keyword_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """``root, keyword, docs, hits`` per collection and keyword."""
    counts = word_counts_of(_store(spark, store_dir), extra=("root",))
    return counts.groupBy("root", "keyword").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("n").alias("hits")
    )


def top_documents_per_keyword(spark: SparkSession, store_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` documents with the most hits of each keyword.

    Ranked with ``row_number`` and a ``rank <= k`` filter, which Spark
    turns into a per-task group limit before the shuffle, so each keyword's
    huge group never reaches one task whole.
    """
    counts = word_counts_of(_store(spark, store_dir))
    w = Window.partitionBy("keyword").orderBy(F.desc("n"), F.asc("doc_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("keyword", F.col("rank").cast("int").alias("rank"), "doc_id", "n")
    )


# ---------------------------------------------------------------- orderings


def profiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """``doc_id, profile``: substring counts of a document in one row."""
    return keyword_profile(substring_counts_of(_store(spark, store_dir)))


def signatures(spark: SparkSession, store_dir: str, ties: str = "drop") -> DataFrame:
    """``doc_id, signature``: keywords from least to most frequent."""
    return rank_signature(substring_counts_of(_store(spark, store_dir)), ties=ties)


def signatures_keep_ties(spark: SparkSession, store_dir: str) -> DataFrame:
    """``doc_id, signature`` with tied keywords kept, alphabetically."""
    return signatures(spark, store_dir, ties="keep")


def same_rank_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """``signature, n_docs``: documents per keyword ordering."""
    return signature_histogram(signatures(spark, store_dir))


def same_rank_keep_ties_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """``signature, n_docs`` over full orderings with ties kept."""
    return signature_histogram(signatures_keep_ties(spark, store_dir))


def signature_peers(spark: SparkSession, store_dir: str) -> DataFrame:
    """``doc_id, signature, peers``: other documents sharing the signature.

    The histogram has at most one row per ordered selection of keywords
    (64 for four keywords), a bound fixed by the list, so it is broadcast
    instead of windowing over a handful of giant signature groups.
    """
    sigs = signatures(spark, store_dir)
    hist = signature_histogram(sigs)
    return sigs.join(F.broadcast(hist), "signature").select(
        "doc_id", "signature", (F.col("n_docs") - 1).alias("peers")
    )


def signature_position_histogram(spark: SparkSession, store_dir: str) -> DataFrame:
    """``keyword, position, n_docs``: how often a keyword holds each place."""
    sigs = signatures(spark, store_dir)
    return (
        sigs.select(F.posexplode("signature").alias("p", "keyword"))
        .groupBy("keyword", (F.col("p") + 1).cast("int").alias("position"))
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )


def signature_length_histogram(spark: SparkSession, store_dir: str) -> DataFrame:
    """``length, n_docs``: documents by the number of keywords in their signature."""
    sigs = signatures(spark, store_dir)
    return sigs.groupBy(F.size("signature").cast("int").alias("length")).agg(
        F.count(F.lit(1)).alias("n_docs")
    )


def tie_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Documents whose results depend on a tie rule."""
    s = _store(spark, store_dir)
    return tie_details(word_counts_of(s), substring_counts_of(s))


# ---------------------------------------------------------------- both modes


def matcher_disagreement(spark: SparkSession, store_dir: str) -> DataFrame:
    """``doc_id, keyword, word_n, sub_n`` where the two matchers differ."""
    s = _store(spark, store_dir)
    w = word_counts_of(s).withColumnRenamed("n", "word_n")
    sub = substring_counts_of(s).withColumnRenamed("n", "sub_n")
    both = w.join(sub, ["doc_id", "keyword"], "full")
    return both.select(
        "doc_id",
        "keyword",
        F.coalesce("word_n", F.lit(0)).cast("bigint").alias("word_n"),
        F.coalesce("sub_n", F.lit(0)).cast("bigint").alias("sub_n"),
    ).where(F.col("word_n") != F.col("sub_n"))


def _per_keyword_totals(spark: SparkSession, counts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``keyword, docs, hits`` for every keyword, zeros included."""
    per_kw = counts.groupBy("keyword").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("hits"))
    return (
        _keyword_frame(spark, keywords)
        .join(per_kw, "keyword", "left")
        .select(
            "keyword",
            F.coalesce("docs", F.lit(0)).cast("bigint").alias("docs"),
            F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        )
    )


def keyword_document_frequency(spark: SparkSession, store_dir: str) -> DataFrame:
    """``mode, keyword, docs, hits`` for both matchers and every keyword."""
    s = _store(spark, store_dir)
    parts = []
    for mode, counts in (("word", word_counts_of(s)), ("substring", substring_counts_of(s))):
        t = _per_keyword_totals(spark, counts, DEFAULT_KEYWORDS)
        parts.append(t.select(F.lit(mode).alias("mode"), "keyword", "docs", "hits"))
    return parts[0].unionByName(parts[1])


def absent_keyword_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """``mode, keyword, n_docs``: documents with some hit but none of this keyword."""
    s = _store(spark, store_dir)
    parts = []
    for mode, counts in (("word", word_counts_of(s)), ("substring", substring_counts_of(s))):
        hit_docs = counts.agg(F.countDistinct("doc_id").alias("hit_docs"))
        t = _per_keyword_totals(spark, counts, DEFAULT_KEYWORDS).crossJoin(hit_docs)  # one row
        parts.append(
            t.select(
                F.lit(mode).alias("mode"),
                "keyword",
                (F.col("hit_docs") - F.col("docs")).cast("bigint").alias("n_docs"),
            )
        )
    return parts[0].unionByName(parts[1])


def keyword_cooccurrence(spark: SparkSession, store_dir: str) -> DataFrame:
    """``keyword_a, keyword_b, n_docs`` for all pairs of keywords, zeros included.

    One pass: each document's keyword set is built once, then a single
    global aggregation counts every pair with conditional sums.
    """
    s = _store(spark, store_dir)
    kws = sorted(DEFAULT_KEYWORDS)
    pairs = [(a, b) for i, a in enumerate(kws) for b in kws[i + 1:]]
    sets = word_counts_of(s).groupBy("doc_id").agg(F.collect_set("keyword").alias("ks"))
    sums = [
        F.sum((F.array_contains("ks", a) & F.array_contains("ks", b)).cast("long")).alias(f"p{i}")
        for i, (a, b) in enumerate(pairs)
    ]
    row = sets.agg(*sums)
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("keyword_a"), F.lit(b).alias("keyword_b"), F.coalesce(F.col(f"p{i}"), F.lit(0)).cast("bigint").alias("n_docs"))
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return row.select(F.inline(rows))


# ---------------------------------------------------------------- approximate


def approx_distinct_tokens_per_doc(spark: SparkSession, store_dir: str, rsd: float = 0.01) -> DataFrame:
    """``doc_id, distinct_tokens``: HyperLogLog++ estimate of distinct letter tokens.

    Duplicated lines add no new tokens, so no de-duplication is needed;
    sketches merge map-side, so a huge file never gathers in one task.
    """
    s = _store(spark, store_dir)
    per_file = (
        spread(s.lines.select("file_id", "text"))
        .select("file_id", F.explode(letter_tokens("text")).alias("token"))
        .groupBy("file_id")
        .agg(F.approx_count_distinct("token", rsd).alias("distinct_tokens"))
    )
    docs = current_files(s.files).select("file_id", "doc_id")
    return per_file.join(docs, "file_id").select(
        "doc_id", F.col("distinct_tokens").cast("double").alias("distinct_tokens")
    )


def approx_top_tokens(spark: SparkSession, store_dir: str, k: int = 100) -> DataFrame:
    """``token, n``: the ``k`` most frequent letter tokens of the corpus.

    Counts are exact (partial aggregation absorbs hot tokens map-side), so they meet any approximation bound; the top-k is a bounded
    ``TakeOrderedAndProject``.
    """
    s = _store(spark, store_dir)
    found = corpus_lines(s.files, s.lines).select(F.explode(letter_tokens("text")).alias("token"))
    counts = found.groupBy("token").agg(F.count("*").alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("token")).limit(k)


def approx_count_quantiles(spark: SparkSession, store_dir: str, accuracy: int = 10_000) -> DataFrame:
    """``keyword, docs, p50, p90, p99`` of per-document word counts."""
    counts = word_counts_of(_store(spark, store_dir))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return counts.groupBy("keyword").agg(F.count(F.lit(1)).alias("docs"), q.alias("q")).select(
        "keyword",
        "docs",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def sample_documents(col: str, fraction: float, seed: int) -> F.Column:
    """Deterministic Bernoulli coin per value of ``col``, independent of content.

    A seeded 64-bit hash mapped to [0, 1): re-running a task after a lost
    executor draws the same coins, unlike ``rand()``.
    """
    u = (F.xxhash64(F.col(col), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    return u < F.lit(fraction)


def sampled_dominant_histogram(
    spark: SparkSession, store_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """``keyword, n_docs_est``: the dominant histogram from a document sample.

    A document is its current file version, so the coin is drawn on
    ``file_id``; the filter applies to the lines before any matching, and the
    sample costs a tenth of the full report.
    """
    s = _store(spark, store_dir)
    lines = s.lines.where(sample_documents("file_id", fraction, seed))
    counts = corpus_counts(s.files, lines, DEFAULT_KEYWORDS, "word")
    hist = dominant_histogram(dominant_keyword(counts))
    return hist.select("keyword", (F.col("n_docs") / F.lit(fraction)).cast("double").alias("n_docs_est"))




def keyword_profile_clusters(spark: SparkSession, store_dir: str, k: int = 4) -> DataFrame:
    """``doc_id, cluster, share, center``: documents grouped by their keyword mix.

    A document's vector is the share of each keyword (default list order)
    in its whole-word hits.
    """
    from lexitally.operators.clusters import kmeans_fixed_point

    counts = word_counts_of(_store(spark, store_dir))
    per_doc = counts.groupBy("doc_id").pivot("keyword", list(DEFAULT_KEYWORDS)).agg(F.first("n"))
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in DEFAULT_KEYWORDS), F.lit(0))
    shares = per_doc.select(
        "doc_id",
        F.array(*[(F.coalesce(F.col(c), F.lit(0)) / total).cast("double") for c in DEFAULT_KEYWORDS]).alias("share"),
    )
    clustered, _ = kmeans_fixed_point(shares, "share", k)
    return clustered.select("doc_id", "cluster", "share", "center")


def directory_same_rank_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """``root, signature, n_docs``: the keyword-ordering report per collection directory.

    Documents belong to the root of their current version; equal names in
    different roots stay different documents.  Summed over roots, n_docs
    equals the corpus-wide ordering report.
    """
    counts = substring_counts_of(_store(spark, store_dir), extra=("root",))
    sigs = rank_signature(counts, keys=("root",))
    return signature_histogram(sigs, keys=("root",))


def document_keyword_drift(spark: SparkSession, store_dir: str) -> DataFrame:
    """``root, month, keyword, share, previous_share, change``: keyword shares from month to month.

    A share is a keyword's part of all whole-word hits of a collection directory in
    the UTC month in which its documents were modified.  Months are listed with
    all keywords if they and the calendar month before have hits.
    """
    counts = word_counts_of(_store(spark, store_dir), extra=("root", "modified_at"))
    month = F.trunc(F.col("modified_at").cast("date"), "month").alias("month")
    hits = counts.groupBy("root", month, "keyword").agg(F.sum("n").alias("n"))
    totals = hits.groupBy("root", "month").agg(F.sum("n").alias("total"))
    cells = totals.crossJoin(_keyword_frame(spark, DEFAULT_KEYWORDS)).join(hits, ["root", "month", "keyword"], "left")
    shares = cells.select("root", "month", "keyword", (F.coalesce("n", F.lit(0)) / F.col("total")).alias("share"))
    before = shares.select(
        "root", F.add_months("month", 1).alias("month"), "keyword", F.col("share").alias("previous_share")
    )
    return shares.join(before, ["root", "month", "keyword"]).select(
        "root", F.date_format("month", "yyyy-MM").alias("month"), "keyword", "share", "previous_share",
        (F.col("share") - F.col("previous_share")).alias("change"),
    )
