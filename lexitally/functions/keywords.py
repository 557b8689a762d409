"""Keyword lists: defaults and the rules a list must meet before a report runs.

A keyword list is ordered.  Whole-word matching ignores the order, but the
consuming substring matcher looks for keywords one after another, so the
same keywords in another order can give other counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The report's default list, in matching order.
DEFAULT_KEYWORDS: tuple[str, ...] = ("education", "politics", "sports", "agriculture")

# Common English words that occur in general prose, for word-mode reports on
# tables that do not carry the default keywords.
COMMON_WORDS: tuple[str, ...] = ("that", "for", "was", "with")

# Frequent English word fragments, in matching order, for substring reports.
WORD_FRAGMENTS: tuple[str, ...] = ("tion", "the", "ent", "ing")

WORD_MODES = ("word", "both")
SUBSTRING_MODES = ("substring", "both")

# Reasons a list is rejected, in the order they are checked.
REASONS = ("null_or_empty", "whitespace", "duplicate", "non_letter", "separator")

_WHITESPACE = re.compile(r"\s", re.UNICODE)
_LETTERS = re.compile(r"[a-z]+")
_SEPARATORS = ("/", "-", ",")


class KeywordListError(ValueError):
    """A keyword list breaks one of the rules in ``REASONS``."""

    def __init__(self, reason: str, keywords: Sequence[str | None]):
        super().__init__(f"invalid keyword list ({reason}): {list(keywords)!r}")
        self.reason = reason


def first_broken_rule(keywords: Sequence[str | None], mode: str) -> str | None:
    """Return the first rule of ``REASONS`` that ``keywords`` break, or None.

    Keywords are lower-cased first, so case alone never invalidates a list.
    ``mode`` is ``word``, ``substring`` or ``both``; only word matching
    requires letters a-z, since any other character could never be part of
    a whole word.
    """
    lowered = [None if k is None else k.lower() for k in keywords]
    if not lowered or any(k is None or k == "" for k in lowered):
        return "null_or_empty"
    if any(_WHITESPACE.search(k) for k in lowered):
        return "whitespace"
    if len(set(lowered)) != len(lowered):
        return "duplicate"
    if mode in WORD_MODES and not all(_LETTERS.fullmatch(k) for k in lowered):
        return "non_letter"
    if any(s in k for k in lowered for s in _SEPARATORS):
        return "separator"
    return None


def normalize_keywords(keywords: Iterable[str | None], mode: str = "both") -> tuple[str, ...]:
    """Lower-case and validate a keyword list, keeping its order."""
    keywords = list(keywords)
    reason = first_broken_rule(keywords, mode)
    if reason is not None:
        raise KeywordListError(reason, keywords)
    return tuple(k.lower() for k in keywords)


def keyword_array(keywords: Sequence[str]) -> Column:
    """The keyword list as a literal ``array<string>`` column."""
    return F.array(*[F.lit(k) for k in keywords])


def validate_keyword_sets(keyword_sets: DataFrame) -> DataFrame:
    """Check every list of a ``keyword_sets`` table; one row per ``set_id``.

    Columns: ``set_id, n_keywords, valid, reason, mode, keywords`` where
    ``reason`` is the first broken rule (null when valid), ``mode`` the
    list's matching mode and ``keywords`` the lower-cased list in position
    order.  Runs as one aggregation on Spark; the table is a parameter table,
    but nothing here needs it to be small.
    """
    kw = F.lower(F.col("keyword"))
    rows = keyword_sets.select(
        "set_id",
        "position",
        "mode",
        kw.alias("kw"),
        (F.col("keyword").isNull() | (kw == "")).alias("is_empty"),
        # Python's str.isspace() set: Java's \s, the file separators, NEL and Unicode Z.
        kw.rlike(r"[\s\x1c-\x1f\x85\p{Z}]").alias("has_space"),
        (F.col("mode").isin(*WORD_MODES) & ~kw.rlike("^[a-z]+$")).alias("non_letter"),
        kw.rlike("[/,-]").alias("has_sep"),
    )
    per_set = rows.groupBy("set_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_keywords"),
        F.max(F.col("is_empty").cast("int")).alias("e"),
        F.max(F.col("has_space").cast("int")).alias("w"),
        (F.count("kw") != F.countDistinct("kw")).alias("d"),
        F.max(F.col("non_letter").cast("int")).alias("l"),
        F.max(F.col("has_sep").cast("int")).alias("s"),
        F.min("mode").alias("mode"),
        F.max("mode").alias("mode_hi"),
        F.sort_array(F.collect_list(F.struct("position", "kw"))).alias("ordered"),
    )
    reason = (
        F.when(F.col("e") == 1, "null_or_empty")
        .when(F.col("w") == 1, "whitespace")
        .when(F.col("d"), "duplicate")
        .when(F.col("l") == 1, "non_letter")
        .when(F.col("s") == 1, "separator")
    )
    return per_set.select(
        "set_id",
        "n_keywords",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(F.col("mode") == F.col("mode_hi"), F.col("mode")).otherwise("mixed").alias("mode"),
        F.transform("ordered", lambda x: x["kw"]).alias("keywords"),
    )
