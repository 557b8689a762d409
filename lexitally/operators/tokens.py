"""Token-level operators, for composing custom reports.

``tokenize_*`` turn ``doc, text`` rows into one row per token; ``match_*``
turn tokens into hits.  The fused counting in ``operators.counting`` does
the same work without materialising every token, and is what the reports
use; these operators suit analyses that need the tokens themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.keywords import keyword_array, normalize_keywords
from lexitally.functions.matching import letter_tokens, substring_hits, whitespace_tokens


def tokenize_letters(corpus: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, token``: one row per lower-cased run of ASCII letters."""
    return corpus.select(doc, F.explode(letter_tokens(text)).alias("token"))


def tokenize_whitespace(corpus: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, token``: one row per lower-cased white-space token, punctuation kept."""
    return corpus.select(doc, F.explode(whitespace_tokens(text)).alias("token"))


def match_words(tokens: DataFrame, keywords: Sequence[str], doc: str = "doc_id") -> DataFrame:
    """``doc, keyword, n``: a hit (``n = 1``) for every letter token equal to a keyword."""
    kws = normalize_keywords(keywords, "word")
    return tokens.where(F.col("token").isin(*kws)).select(doc, F.col("token").alias("keyword"), F.lit(1).cast("bigint").alias("n"))


def match_substrings(tokens: DataFrame, keywords: Sequence[str], doc: str = "doc_id") -> DataFrame:
    """``doc, keyword, n``: consuming substring hits inside each white-space token.

    Keywords are taken in list order; each match is deleted before later
    keywords are sought.
    """
    kws = normalize_keywords(keywords, "substring")
    hits = substring_hits(tokens, [doc], "token", [kws])
    return hits.select(doc, F.element_at(keyword_array(kws), F.col("k") + 1).alias("keyword"), "n")


def sum_hits(hits: DataFrame, doc: str = "doc_id") -> DataFrame:
    """``doc, keyword, n``: hits summed per document and keyword (partial, then final)."""
    return hits.groupBy(doc, "keyword").agg(F.sum("n").alias("n"))
