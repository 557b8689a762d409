"""How many different words parts of the corpus use, from sketches saved once per file version.

A sketch is a few kilobytes that stand for a set of words; sketches of different files merge
into that of all their words together.  With ``LOG_BUCKETS`` of 14 the estimate's standard
error is below 1 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.matching import letter_tokens
from lexitally.session import path_exists, scratch_dir
from lexitally.sources.store import Store, current_files

SKETCH_SCHEMA = "file_id bigint, words binary"
LOG_BUCKETS = 14


def saved_sketches(spark: SparkSession, path: str) -> DataFrame:
    """``file_id, words``: the sketches saved so far."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SKETCH_SCHEMA)
    return spark.read.schema(SKETCH_SCHEMA).parquet(path)


def save_sketches(files: DataFrame, lines: DataFrame, path: str) -> None:
    """Sketch every listed file version that has none in ``path`` yet; only its lines are read into words.

    A version's lines should have arrived.  Re-delivered copies add no new words, so they need
    not be dropped.  Sketches merge within each task, so a huge file is no burden to one.
    """
    spark = files.sparkSession
    new = files.select("file_id").distinct().join(saved_sketches(spark, path), "file_id", "left_anti")
    found = lines.join(new, "file_id").select("file_id", F.explode(letter_tokens("text")).alias("token"))
    sketches = found.groupBy("file_id").agg(F.hll_sketch_agg("token", F.lit(LOG_BUCKETS)).alias("words"))
    sketches.write.mode("append").parquet(path)


def vocabulary_sizes(files: DataFrame, sketches: DataFrame) -> DataFrame:
    """``root, month, docs, words`` per collection and month, per each of them, and over all (nulls)."""
    docs = current_files(files, keep=("modified_at",)).select("file_id", "root", F.date_format("modified_at", "yyyy-MM").alias("month"))
    merged = sketches.join(docs, "file_id").groupBy("root", "month").agg(
        F.count("*").alias("docs"), F.hll_union_agg("words").alias("words")
    )
    # The parts are merged once more for the totals; their number is that of roots times months.
    every = F.array(*[
        F.struct(root.alias("root"), month.alias("month"), F.lit(n).alias("level"))
        for n, (root, month) in enumerate((r, m) for r in (F.col("root"), F.lit(None)) for m in (F.col("month"), F.lit(None)))
    ])
    parts = merged.select("docs", "words", F.explode(every).alias("g"))
    sizes = parts.groupBy("g").agg(F.sum("docs").alias("docs"), F.hll_sketch_estimate(F.hll_union_agg("words")).alias("words"))
    return sizes.select("g.root", "g.month", "docs", F.col("words").cast("double").alias("words"))


def vocabulary_rollup(spark: SparkSession, store_dir: str, sketch_dir: str | None = None) -> DataFrame:
    """Save sketches that are missing, and answer all groups from the saved ones."""
    s, path = Store(spark, store_dir), sketch_dir or scratch_dir(spark, "vocabulary")
    save_sketches(s.files, s.lines, path)
    return vocabulary_sizes(s.files, saved_sketches(spark, path))
