"""The two reports over any ``doc, text`` table, as single lazy plans.

A document may span many rows.  For the document store, with its
re-delivered lines and versions, use ``lexitally.plans.corpus``, which
applies the corpus rules first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lexitally.functions.keywords import DEFAULT_KEYWORDS
from lexitally.operators.counting import keyword_counts
from lexitally.operators.ranking import dominant_histogram, dominant_keyword, rank_signature, signature_histogram


def dominant_report(
    corpus: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, doc: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``keyword, n_docs``: documents in which each keyword is the most frequent (whole words)."""
    return dominant_histogram(dominant_keyword(keyword_counts(corpus, doc, text, keywords, "word"), doc=doc))


def same_rank_report(
    corpus: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, doc: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``signature, n_docs``: documents per keyword ordering (consuming substrings, list order kept)."""
    counts = keyword_counts(corpus, doc, text, keywords, "substring")
    return signature_histogram(rank_signature(counts, doc=doc))
