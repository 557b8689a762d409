"""From keyword counts to winners, orderings and their histograms.

All functions take a counts frame ``doc, keyword, n`` (one row per document
and keyword with ``n >= 1``) and are deterministic: ties are broken by
keyword, never by arrival order.

* dominant keyword: the keyword with the most hits; ties go to the
  alphabetically first.
* rank signature: the keywords by ascending count; of keywords with equal
  counts only the alphabetically last stays (the ordering is keyed by
  count, so one keyword per distinct count).  ``ties="keep"`` keeps every
  keyword, tied ones in alphabetical order.

A document has at most one row per keyword after counting, so the per-
document lists built here are bounded by the keyword list's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ranked(doc: str) -> Column:
    """Per-document ``array<struct<n, keyword>>`` sorted by ascending n, then keyword."""
    return F.sort_array(F.collect_list(F.struct("n", "keyword")))


def dominant_keyword(counts: DataFrame, doc: str = "doc_id", keys: tuple[str, ...] = ()) -> DataFrame:
    """``doc, keys..., keyword, n``: each document's winner and its hits."""
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("keyword").alias("keyword")))
    return counts.groupBy(*keys, doc).agg(best.alias("b")).select(
        *keys, doc, F.col("b.keyword").alias("keyword"), (-F.col("b.neg")).alias("n")
    )


def dominant_histogram(dominant: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., keyword, n_docs``: documents won per keyword."""
    return dominant.groupBy(*keys, "keyword").agg(F.count(F.lit(1)).alias("n_docs"))


def dominant_margin(counts: DataFrame, doc: str = "doc_id") -> DataFrame:
    """Winner, runner-up and the gap between their counts, per document."""
    ordered = F.sort_array(
        F.collect_list(F.struct((-F.col("n")).alias("neg"), F.col("keyword").alias("keyword")))
    )
    per_doc = counts.groupBy(doc).agg(ordered.alias("o"))
    first, second = F.element_at("o", 1), F.try_element_at("o", F.lit(2))
    runner_n = F.coalesce(-second["neg"], F.lit(0)).cast("bigint")
    return per_doc.select(
        doc,
        first["keyword"].alias("winner"),
        (-first["neg"]).cast("bigint").alias("winner_n"),
        second["keyword"].alias("runner_up"),
        runner_n.alias("runner_n"),
        ((-first["neg"]) - runner_n).cast("bigint").alias("margin"),
    )


def keyword_profile(counts: DataFrame, doc: str = "doc_id", keys: tuple[str, ...] = ()) -> DataFrame:
    """``doc, profile``: the document's ``(keyword, n)`` pairs sorted by keyword."""
    pairs = F.sort_array(F.collect_list(F.struct("keyword", "n")))
    return counts.groupBy(*keys, doc).agg(pairs.alias("profile"))


def signature_of(ranked: Column, ties: str = "drop") -> Column:
    """Keyword ordering from an ascending ``array<struct<n, keyword>>``."""
    if ties == "keep":
        kept = ranked
    elif ties == "drop":
        kept = F.filter(
            ranked,
            lambda x, i: (i == F.size(ranked) - 1) | (ranked[i + 1]["n"] != x["n"]),
        )
    else:
        raise ValueError("ties must be 'drop' or 'keep'")
    return F.transform(kept, lambda x: x["keyword"])


def rank_signature(
    counts: DataFrame, doc: str = "doc_id", ties: str = "drop", keys: tuple[str, ...] = ()
) -> DataFrame:
    """``keys..., doc, signature``: keywords from least to most frequent."""
    per_doc = counts.groupBy(*keys, doc).agg(_ranked(doc).alias("r"))
    return per_doc.select(*keys, doc, signature_of(F.col("r"), ties).alias("signature"))


def signature_histogram(signatures: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., signature, n_docs``: documents per ordering."""
    return signatures.groupBy(*keys, "signature").agg(F.count(F.lit(1)).alias("n_docs"))


def tie_details(word_counts: DataFrame, substring_counts: DataFrame, doc: str = "doc_id") -> DataFrame:
    """Documents whose results depend on a tie rule.

    ``doc, top_tied, dropped``: keywords sharing the largest word count
    (when two or more do) and keywords the signature rule removes.
    """
    top = word_counts.groupBy(doc).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg"), F.col("keyword").alias("keyword")))).alias("o")
    )
    top = top.select(
        doc,
        F.transform(F.filter("o", lambda x: x["neg"] == F.col("o")[0]["neg"]), lambda x: x["keyword"]).alias("t"),
    ).select(doc, F.when(F.size("t") > 1, F.col("t")).otherwise(F.array().cast("array<string>")).alias("top_tied"))
    sub = substring_counts.groupBy(doc).agg(_ranked(doc).alias("r"))
    sub = sub.select(
        doc,
        F.array_sort(
            F.transform(
                F.filter("r", lambda x, i: (i < F.size("r") - 1) & (F.col("r")[i + 1]["n"] == x["n"])),
                lambda x: x["keyword"],
            )
        ).alias("dropped"),
    )
    empty = F.array().cast("array<string>")
    both = top.join(sub, doc, "full")
    return both.select(
        doc,
        F.coalesce("top_tied", empty).alias("top_tied"),
        F.coalesce("dropped", empty).alias("dropped"),
    ).where((F.size("top_tied") > 0) | (F.size("dropped") > 0))
