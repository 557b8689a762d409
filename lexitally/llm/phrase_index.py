"""Positional inverted index of a corpus, and searches for phrases of other texts in it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.common import lower_ascii, stored

#: What separates words: every ASCII character but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Terms of a window, the rarest ones, whose lists are intersected first.
ANCHORS = 2


def padded_words(text: Column) -> Column:
    """Lower-cased words with one empty string before and one behind them; null has no words."""
    return F.split(F.concat(F.lit(" "), lower_ascii(F.coalesce(text, F.lit(""))), F.lit(" ")), SEPARATORS, -1)


@dataclass(frozen=True)
class PhraseIndex:
    """Postings ``row, doc_id, term, pos`` of the terms that searched phrases hold.

    ``row`` numbers the documents, as ids may repeat.  The empty term stands behind
    each document's last word, so its position tells the document's length.
    """

    postings: DataFrame

    def lengths(self) -> DataFrame:
        """``row, doc_id, n_words`` of every document."""
        ends = self.postings.where("term = '' and pos > 0")
        return ends.select("row", "doc_id", (F.col("pos") - 1).cast("long").alias("n_words"))


def read_phrases(items: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Distinct word sequences ``phrase, words``, and ``phrase, item_id`` of the items that have them."""
    words = F.filter(padded_words(F.col(text_col)), lambda w: w != "")
    rows = items.select(F.col(id_col).alias("item_id"), words.alias("words")).where("size(words) > 0")
    phrases = stored(rows.select("words").distinct().select(F.monotonically_increasing_id().alias("phrase"), "words"), "phrases")
    return phrases, stored(rows.join(phrases, "words").select("phrase", "item_id").distinct(), "phrase-items")


def build_index(docs: DataFrame, phrases: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> PhraseIndex:
    """Store the positions at which ``docs`` hold any term of ``phrases``.

    The text is read once.  The terms are a written table, so they are broadcast
    to the scan if they are small and joined by a shuffle otherwise.
    """
    empty = docs.sparkSession.range(1).select(F.lit("").alias("term"))
    terms = stored(phrases.select(F.explode("words").alias("term")).union(empty).distinct(), "terms")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), padded_words(F.col(text_col)).alias("words")
    )
    tokens = rows.select("row", "doc_id", F.posexplode("words").alias("pos", "term"))
    return PhraseIndex(stored(tokens.join(terms, "term").select("row", "doc_id", "term", "pos"), "postings"))


def anchored_windows(index: PhraseIndex, phrases: DataFrame, size: int) -> DataFrame:
    """``phrase, window, offset, term``: the rarest terms of every different window of ``size`` words.

    Shorter phrases are one window.  A window that a phrase repeats counts once, at its first place, so
    a phrase of one word over and over is a single window.  ``offset`` counts from the phrase's first word.
    """
    # Written, so that the join knows how small it is.
    counts = stored(index.postings.groupBy("term").agg(F.count("*").alias("n")), "term-counts")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    places = phrases.select("phrase", "words", F.explode(starts).alias("window"))
    windows = places.groupBy("phrase", F.slice("words", F.col("window") + 1, size).alias("words")).agg(F.min("window").alias("window"))
    terms = windows.select("phrase", "window", F.posexplode("words").alias("at", "term"))
    rarest = Window.partitionBy("phrase", "window").orderBy(F.coalesce("n", F.lit(0)), "at")
    ranked = terms.join(counts, "term", "left").withColumn("place", F.row_number().over(rarest))
    return ranked.where(F.col("place") <= ANCHORS).select("phrase", "window", (F.col("window") + F.col("at")).alias("offset"), "term")


def phrase_runs(index: PhraseIndex, phrases: DataFrame, size: int) -> DataFrame:
    """Runs of at least ``size`` words that documents share with phrases; together they cover all shared words.

    Returns ``row, phrase, first, last`` (document positions).  A phrase of fewer
    words must occur whole.  The lists of each window's rarest terms, moved back by
    their offsets, are intersected first; only where they agree on a start are
    the lists of that window's other terms looked at.
    """
    anchors = stored(anchored_windows(index, phrases, size), "anchors")
    lists = anchors.select("phrase", "offset", "term").distinct()
    moved = index.postings.join(lists, "term").select("row", "phrase", (F.col("pos") - F.col("offset")).alias("start"), "offset")
    windows = anchors.groupBy("phrase", "window").agg(F.collect_set("offset").alias("offsets"))
    needed = stored(windows.groupBy("phrase").agg(F.collect_list(F.struct("window", "offsets")).alias("windows")), "windows")
    agreed = moved.groupBy("row", "phrase", "start").agg(F.collect_set("offset").alias("seen")).join(needed, "phrase")
    met = F.filter("windows", lambda w: F.size(F.array_except(w["offsets"], "seen")) == 0)
    covered = F.flatten(F.transform(met, lambda w: F.sequence(w["window"], w["window"] + size - 1)))
    starts = stored(agreed.select("row", "phrase", "start", F.array_distinct(covered).alias("offsets")).where("size(offsets) > 0"), "starts")

    terms = phrases.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("offset", "term"))
    looked_at = starts.select("row", "phrase", "start", F.explode("offsets").alias("offset"))
    expected = looked_at.join(terms, ["phrase", "offset"]).withColumn("pos", F.col("start") + F.col("offset"))
    rows = stored(starts.select("row").distinct(), "rows")
    there = index.postings.join(rows, "row", "left_semi").select("row", "pos", "term")
    found = expected.join(there, ["row", "pos", "term"])
    in_phrase = Window.partitionBy("row", "phrase", "start").orderBy("offset")
    runs = found.withColumn("run", F.col("offset") - F.row_number().over(in_phrase))
    return (
        runs.groupBy("row", "phrase", "start", "run")
        .agg(F.min("pos").alias("first"), F.max("pos").alias("last"), F.count("*").alias("n"), F.first("length").alias("length"))
        .where(F.col("n") >= F.least(F.lit(size), "length"))
        .select("row", "phrase", "first", "last")
    )


def near_phrases(index: PhraseIndex, phrases: DataFrame, within: int) -> DataFrame:
    """``row, phrase, pos``: places whose surrounding words hold every term of a phrase.

    ``pos`` is that of the phrase's rarest term; the others stand at most ``within``
    words from it, in any order.
    """
    counts = index.postings.groupBy("term").agg(F.count("*").alias("n"))
    terms = phrases.select("phrase", F.explode(F.array_distinct("words")).alias("term"))
    rarest = Window.partitionBy("phrase").orderBy(F.coalesce("n", F.lit(0)), "term")
    ranked = stored(terms.join(counts, "term", "left").withColumn("place", F.row_number().over(rarest)), "ranked-terms")
    centres = index.postings.join(ranked.where("place = 1"), "term").select("row", "phrase", F.col("pos").alias("centre"))
    beside = centres.join(ranked.select("phrase", "term"), "phrase").join(index.postings, ["row", "term"])
    close = beside.where(F.abs(F.col("pos") - F.col("centre")) <= within)
    held = close.groupBy("row", "phrase", "centre").agg(F.count_distinct("term").alias("held"))
    sizes = ranked.groupBy("phrase").agg(F.count("*").alias("size"))
    return held.join(sizes, "phrase").where("held = size").select("row", "phrase", F.col("centre").alias("pos"))


def find_leaks(
    docs: DataFrame, items: DataFrame, size: int = 10, doc_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Documents that repeat ``size`` consecutive words of any item.

    Returns for every row of ``docs``: row (a number of its own), doc_id, n_words, n_hit
    (words inside such passages) and item_ids (sorted as strings; null ids are left out).
    """
    phrases, phrase_items = read_phrases(items, item_col, text_col)
    index = build_index(docs, phrases, doc_col, text_col)
    runs = stored(phrase_runs(index, phrases, size), "runs")
    hit = runs.select("row", F.explode(F.sequence("first", "last")).alias("pos")).distinct()
    words = hit.groupBy("row").agg(F.count("*").alias("n_hit"))
    named = runs.join(phrase_items, "phrase").select("row", F.col("item_id").cast("string").alias("item"))
    names = named.distinct().groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    leaks = stored(words.join(names, "row", "left"), "leaks")
    return index.lengths().join(leaks, "row", "left").select(
        "row", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_leaks(docs: DataFrame, items: DataFrame, size: int = 10, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that repeat ``size`` consecutive words of any item; all columns stay.

    Rows are told apart by the 64-bit hash of their text, which alone decides.
    """
    key = F.xxhash64(F.col(text_col))
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    leaks = find_leaks(texts, items.withColumnRenamed(text_col, "text"), size, "key", item_col)
    keys = stored(leaks.where("n_hit > 0").select(F.col("doc_id").alias("leaked_text")).distinct(), "leaked-texts")
    return docs.join(keys, key == keys["leaked_text"], "left_anti")
