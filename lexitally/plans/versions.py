"""Jobs over file versions: arrival order, changes between versions, keyword lists.

A path's *visible* versions are those that are not tombstones, not hidden
and not in a subdirectory; the corpus is each path's highest version when
that one is visible.  Version pairs compare each visible version with the
previous visible one of the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.keywords import DEFAULT_KEYWORDS, validate_keyword_sets
from lexitally.operators.counting import version_counts
from lexitally.operators.ranking import rank_signature
from lexitally.sources.store import Store, out_of_order_versions, visible_versions


def late_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Versions that arrived after a higher version of their path."""
    return out_of_order_versions(Store(spark, store_dir).files)


def version_pairs(files: DataFrame) -> DataFrame:
    """``path, from_version, to_version, from_file, to_file`` for consecutive visible versions."""
    w = Window.partitionBy("path").orderBy("version")
    v = visible_versions(files).select("path", "version", "file_id")
    return (
        v.select(
            "path",
            F.lag("version").over(w).alias("from_version"),
            F.col("version").alias("to_version"),
            F.lag("file_id").over(w).alias("from_file"),
            F.col("file_id").alias("to_file"),
        )
        .where(F.col("from_version").isNotNull())
    )


def version_signature_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Signature of each visible version next to the previous one's."""
    s = Store(spark, store_dir)
    pairs = version_pairs(s.files)
    counts = version_counts(s.files, s.lines, DEFAULT_KEYWORDS, "substring")
    sigs = rank_signature(counts, doc="file_id")
    empty = F.array().cast("array<string>")
    a = sigs.select(F.col("file_id").alias("from_file"), F.col("signature").alias("from_signature"))
    b = sigs.select(F.col("file_id").alias("to_file"), F.col("signature").alias("to_signature"))
    joined = pairs.join(a, "from_file", "left").join(b, "to_file", "left")
    return joined.select(
        "path",
        "from_version",
        "to_version",
        F.coalesce("from_signature", empty).alias("from_signature"),
        F.coalesce("to_signature", empty).alias("to_signature"),
    ).withColumn("changed", F.col("from_signature") != F.col("to_signature"))


def signature_transitions(spark: SparkSession, store_dir: str) -> DataFrame:
    """``from_signature, to_signature, n_changes``: how often one ordering became another between versions."""
    changed = version_signature_changes(spark, store_dir).where("changed")
    return changed.groupBy("from_signature", "to_signature").agg(F.count(F.lit(1)).alias("n_changes"))


def version_count_deltas(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per version pair and keyword, how the whole-word count changed."""
    s = Store(spark, store_dir)
    pairs = version_pairs(s.files)
    counts = version_counts(s.files, s.lines, DEFAULT_KEYWORDS, "word").select("file_id", "keyword", "n")
    a = counts.select(F.col("file_id").alias("from_file"), "keyword", F.col("n").alias("from_n"))
    b = counts.select(F.col("file_id").alias("to_file"), "keyword", F.col("n").alias("to_n"))
    left = pairs.join(a, "from_file")
    right = pairs.join(b, "to_file")
    keys = ["path", "from_version", "to_version", "keyword"]
    both = left.select(*keys, "from_n").join(right.select(*keys, "to_n"), keys, "full")
    out = both.select(
        *keys,
        F.coalesce("from_n", F.lit(0)).cast("bigint").alias("from_n"),
        F.coalesce("to_n", F.lit(0)).cast("bigint").alias("to_n"),
    ).withColumn("delta", F.col("to_n") - F.col("from_n"))
    return out.where(F.col("delta") != 0).select(
        "path", "from_version", "to_version", "keyword", "from_n", "to_n", "delta"
    )


def keyword_set_validation(spark: SparkSession, store_dir: str) -> DataFrame:
    """``set_id, n_keywords, valid, reason`` for every keyword list."""
    return validate_keyword_sets(Store(spark, store_dir).keyword_sets).select(
        "set_id", "n_keywords", "valid", "reason"
    )


def valid_lists(keyword_sets: DataFrame, modes: tuple[str, ...]) -> list[tuple[int, list[str]]]:
    """The valid lists usable in ``modes``, as ``(set_id, keywords)``.

    Keyword lists are a job parameter, typed in by people: they are collected to
    the driver and shipped with the tasks.
    """
    checked = validate_keyword_sets(keyword_sets).where(F.col("valid") & F.col("mode").isin(*modes))
    return [(r["set_id"], list(r["keywords"])) for r in checked.orderBy("set_id").collect()]
