"""Keyword counts per document.

A document may span many rows (a file is many lines, a conversation many
turns), so counting is always: compute per-row hit counts where the row is
(narrow, no shuffle), keep only rows with hits, then sum per document with a
partial-then-final aggregation.

For the document store, rows are lines that may be re-delivered.  Copies of
a line give identical per-line hits, so duplicates are removed *after*
matching, on the small ``(file_id, line_no, keyword, n)`` hit rows, and the
text itself is never shuffled.  Hits are summed per file and only then
joined to the corpus listing, so one huge file cannot skew a join: the
partial aggregation has already folded its lines into four rows per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.keywords import keyword_array, normalize_keywords
from lexitally.functions.matching import substring_hits, word_counts
from lexitally.session import scratch_dir
from lexitally.sources.store import current_files, lines_once, spread, visible_versions

MODES = ("word", "substring")
#: Line number from which a file is too long to be counted by one task.
LONG_FILE = 1 << 16


def row_hits(df: DataFrame, keys: Sequence[str], text: str, keywords: Sequence[str], mode: str) -> DataFrame:
    """``keys..., k, n``: hits of keyword number ``k`` in each row, ``n >= 1``.

    Word matching is one JVM regular expression per row.  Substring
    matching runs the consuming matcher in Arrow batches (see
    ``substring_hits``).
    """
    rows = spread(df.select(*keys, text))
    if mode == "word":
        counted = rows.select(*keys, word_counts(F.col(text), keywords).alias("counts"))
        # The outer form keeps the optimizer from inferring a size(counts) > 0
        # filter, which would evaluate the regular expression a second time.
        exploded = counted.select(*keys, F.posexplode_outer("counts").alias("k", "n"))
        return exploded.where(F.col("n") > 0)
    if mode == "substring":
        return substring_hits(rows, keys, text, [keywords]).drop("list")
    raise ValueError(f"unknown matching mode {mode!r}; expected one of {MODES}")


def name_keywords(df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Replace the keyword index ``k`` by the keyword string."""
    return df.withColumn("keyword", F.element_at(keyword_array(keywords), F.col("k") + 1)).drop("k")


def keyword_counts(
    df: DataFrame,
    id_col: str,
    text_col: str,
    keywords: Sequence[str],
    mode: str = "word",
) -> DataFrame:
    """Hits per document for a table where every row belongs to one document.

    ``id_col, keyword, n``, one row per document and keyword with ``n >= 1``.
    Repeated rows each count.
    """
    keywords = normalize_keywords(keywords, "word" if mode == "word" else "substring")
    hits = row_hits(df, [id_col], text_col, keywords, mode)
    summed = hits.groupBy(id_col, "k").agg(F.sum("n").alias("n"))
    return name_keywords(summed, keywords).select(id_col, "keyword", "n")


def line_hits(lines: DataFrame, keywords: Sequence[str], mode: str) -> DataFrame:
    """``file_id, line_no, k, n``: hits of each stored line, copies removed."""
    hits = row_hits(lines, ["file_id", "line_no"], "text", keywords, mode)
    return hits.groupBy("file_id", "line_no", "k").agg(F.max("n").alias("n"))


def file_counts(lines: DataFrame, keywords: Sequence[str], mode: str) -> DataFrame:
    """``file_id, k, n``: hits per file version over its distinct lines."""
    return line_hits(lines, keywords, mode).groupBy("file_id", "k").agg(F.sum("n").alias("n"))


def corpus_counts(
    files: DataFrame,
    lines: DataFrame,
    keywords: Sequence[str],
    mode: str = "word",
    extra: Sequence[str] = (),
) -> DataFrame:
    """``doc_id, keyword, n`` over the corpus (current versions only).

    ``extra`` names listing columns (``root``, ``modified_at``, ...) to carry
    along for each document.
    """
    keywords = normalize_keywords(keywords, "word" if mode == "word" else "substring")
    docs = current_files(files, keep=extra).select("file_id", "doc_id", *extra)
    counted = file_counts(lines, keywords, mode).join(docs, "file_id")
    return name_keywords(counted, keywords).select("doc_id", "keyword", "n", *extra)


def version_counts(
    files: DataFrame,
    lines: DataFrame,
    keywords: Sequence[str],
    mode: str = "word",
) -> DataFrame:
    """``file_id, path, version, keyword, n`` for every readable version."""
    keywords = normalize_keywords(keywords, "word" if mode == "word" else "substring")
    versions = visible_versions(files).select("file_id", "path", "version")
    counted = file_counts(lines, keywords, mode).join(versions, "file_id")
    return name_keywords(counted, keywords).select("file_id", "path", "version", "keyword", "n")


def token_counts(files: DataFrame, lines: DataFrame, tokens: Callable[[Column], Column]) -> DataFrame:
    """``doc_id, token, n, first_line`` of the corpus; ``tokens`` maps a text column to an array."""
    docs = current_files(files).select("file_id", "doc_id")
    return file_token_counts(lines, tokens, docs).select("doc_id", "token", "n", "first_line")


def file_token_counts(lines: DataFrame, tokens: Callable[[Column], Column], wanted: DataFrame) -> DataFrame:
    """``token, n, first_line`` and the columns of ``wanted`` for each ``file_id`` in it.

    Text moves once, to its file's task, which drops copies of lines, counts, and joins without
    moving the far larger counts.  Files with line numbers from ``LONG_FILE`` on would burden
    a task; their words are folded where they are read.
    """
    spark, path = lines.sparkSession, scratch_dir(lines.sparkSession, "long-files")
    lines = lines.select("file_id", "line_no", "text")
    # Saved, so that the planner knows how few they are.
    lines.where(F.col("line_no") >= LONG_FILE).select("file_id").distinct().write.parquet(path)
    long = spark.read.schema("file_id bigint").parquet(path)

    def counted(rows: DataFrame) -> DataFrame:
        found = rows.select("file_id", "line_no", F.explode(tokens(F.col("text"))).alias("token"))
        return found.groupBy("file_id", "token").agg(F.count("*").alias("n"), F.min("line_no").alias("first_line"))

    gathered = lines.join(long, "file_id", "left_anti").repartition("file_id").dropDuplicates(["file_id", "line_no"])
    short = counted(gathered).join(wanted.hint("shuffle_hash"), "file_id")
    return short.unionByName(counted(lines_once(lines.join(long, "file_id", "left_semi"))).join(wanted, "file_id"))
