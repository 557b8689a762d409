"""Words around the keywords: where substring matching finds them, what marks the documents they
dominate, and every hit with the text around it."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.keywords import DEFAULT_KEYWORDS, keyword_array, normalize_keywords
from lexitally.functions.matching import letter_tokens, substring_hits, word_pattern
from lexitally.operators.counting import corpus_counts
from lexitally.operators.ranking import dominant_keyword
from lexitally.sources.store import Store, current_files


def hit_words(files: DataFrame, lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """``keyword, word, docs, hits``: the words in which substring matching finds each keyword.

    A word is a run of a to z in the lower-cased line.  Words are counted before they are
    matched, so the consuming matcher sees each distinct word once, however often it occurs.
    Only words that hold some keyword leave the scan: deletions start from a whole match.
    """
    keywords = normalize_keywords(keywords, "word")
    every = keyword_array(keywords)

    def holds_one(text: Column) -> Column:
        return F.exists(every, lambda k: F.instr(text, k) > 0)

    lowered = lines.select("file_id", "line_no", F.lower("text").alias("text")).where(holds_one(F.col("text")))
    words = F.filter(F.regexp_extract_all("text", F.lit("[a-z]+"), F.lit(0)), holds_one)
    # Copies of a re-delivered line are dropped on these few words; the text itself is not shuffled.
    found = lowered.select("file_id", "line_no", F.posexplode(words).alias("at", "word")).dropDuplicates(["file_id", "line_no", "at"])
    per_file = found.groupBy("file_id", "word").agg(F.count("*").alias("n"))
    docs = current_files(files).select("file_id")
    words = per_file.join(docs, "file_id").groupBy("word").agg(F.count("*").alias("docs"), F.sum("n").alias("occurrences"))
    hits = substring_hits(words, ["word", "docs", "occurrences"], "word", [keywords])
    keyword = F.element_at(every, F.col("k") + 1)
    return hits.select(keyword.alias("keyword"), "word", "docs", (F.col("n") * F.col("occurrences")).alias("hits"))


def suggested_words(
    files: DataFrame, lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, most: int = 20
) -> DataFrame:
    """``keyword, place, word, share_in, share_out``: words that best mark the documents a keyword wins.

    ``share_in`` is the part of the won documents that hold the word, ``share_out`` that of all
    other documents with a hit.  Within a keyword both have fixed denominators, so their
    difference is compared exactly, as a whole number; ties go to the first word by alphabet.
    """
    winners = dominant_keyword(corpus_counts(files, lines, keywords, "word")).select("doc_id", "keyword")
    ids = current_files(files).select("file_id", "doc_id").join(winners, "doc_id").select("file_id", F.col("keyword").alias("winner"))
    # Re-delivered lines add no new words; a file's words are folded by each task before the shuffle.
    words = lines.select("file_id", F.explode(F.array_distinct(letter_tokens("text"))).alias("word")).distinct()
    words = words.join(ids, "file_id").where(~F.col("word").isin([k.lower() for k in keywords]))
    names = sorted(k.lower() for k in keywords)
    won = F.array(*[F.struct(F.lit(k).alias("keyword"), F.count_if(F.col("winner") == k).alias("held_in")) for k in names])
    held = words.groupBy("word").agg(F.count("*").alias("held"), won.alias("won")).select("word", "held", F.inline("won"))

    # At most one row per keyword.
    sizes = ids.groupBy(F.col("winner").alias("keyword")).agg(F.count("*").alias("docs_in"))
    sizes = sizes.withColumn("docs_out", F.sum("docs_in").over(Window.partitionBy(F.lit(0))) - F.col("docs_in"))
    out = F.col("held") - F.col("held_in")
    lead = F.col("held_in") * F.greatest("docs_out", F.lit(1)) - out * F.col("docs_in")
    rated = held.where("held_in > 0").join(sizes, "keyword").withColumn("lead", lead).where("lead > 0")
    first = Window.partitionBy("keyword").orderBy(F.desc("lead"), "word")
    best = rated.withColumn("place", F.row_number().over(first)).where(F.col("place") <= most)
    share_out = F.when(F.col("docs_out") > 0, out / F.col("docs_out")).otherwise(0.0)
    return best.select("keyword", "place", "word", (F.col("held_in") / F.col("docs_in")).alias("share_in"), share_out.alias("share_out"))


def _in_their_places(keywords: Sequence[str], around: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batches of ``file_id, line_no, text`` as one row per hit, with the text around it."""
    longest_first = sorted(keywords, key=len, reverse=True)
    pattern = re.compile(f"(?<![a-z])(?:{'|'.join(longest_first)})(?![a-z])", re.ASCII | re.IGNORECASE)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, found, before, after = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for hit in pattern.finditer(text):
                    start, end = hit.span()
                    rows.append(row)
                    starts.append(start + 1)
                    found.append(hit[0])
                    before.append(text[max(start - around, 0) : start])
                    after.append(text[end : end + around])
            keys = batch.select(["file_id", "line_no"]).take(pa.array(rows, pa.int64()))
            texts = [pa.array(column, pa.string()) for column in (found, before, after)]
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array(starts, pa.int32()), *texts], ["file_id", "line_no", "start", "found", "before", "after"]
            )

    return find


def concordance(
    files: DataFrame, lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, around: int = 40
) -> DataFrame:
    """``doc_id, line_no, start, keyword, found, before, after``: every whole-word hit in its place.

    ``start`` counts characters from 1, and ``before`` and ``after`` are up to ``around`` characters of
    the line as delivered.  Lines are matched where they are read, and only those with a hit go to
    Python, which walks through each once; only hits are shuffled.
    """
    keywords = normalize_keywords(keywords, "word")
    holding = lines.where(F.col("text").rlike(word_pattern(keywords))).select("file_id", "line_no", "text")
    schema = "file_id bigint, line_no bigint, start int, found string, before string, after string"
    once = holding.mapInArrow(_in_their_places(keywords, around), schema).dropDuplicates(["file_id", "line_no", "start"])
    docs = current_files(files).select("file_id", "doc_id")
    return once.join(docs, "file_id").select("doc_id", "line_no", "start", F.lower("found").alias("keyword"), "found", "before", "after")


# ---------------------------------------------------------------- over a store folder


def substring_hit_words(spark: SparkSession, store_dir: str) -> DataFrame:
    """The words in which each default keyword is found, with documents and hits."""
    s = Store(spark, store_dir)
    return hit_words(s.files, s.lines)


def keyword_suggestions(spark: SparkSession, store_dir: str) -> DataFrame:
    """For each default keyword, twenty words to try in new keyword lists."""
    s = Store(spark, store_dir)
    return suggested_words(s.files, s.lines)


def keyword_concordance(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every whole-word hit of the default keywords with 40 characters on either side."""
    s = Store(spark, store_dir)
    return concordance(s.files, s.lines)
