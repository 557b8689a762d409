"""The document store: file listing, text lines, and what the corpus is.

The store is a set of Parquet tables in one folder:

``doc_files``     one row per file version (path, version, tombstones, ...)
``doc_lines``     the decoded text lines of each file version; dirty, with
                  re-delivered copies of some rows
``keyword_sets``  keyword lists that reports take as a parameter
``runs``          earlier runs of the reports over archived directories
``stage_lines``   the text those runs saved, one row per line
``topic_labels``  editors' topic labels for some files

Every table is read with a declared schema, so a drifted file fails loudly
instead of silently changing types.

**The corpus** is, per path, its highest version, unless that version is a
tombstone, a hidden file (name starting with ``_`` or ``.``) or a file in a
subdirectory of its collection (``dir != root``).  The path is the
document's identity.  A document's lines are its ``doc_lines`` rows, once
per ``(file_id, line_no)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitally.functions.matching import BOM, strip_bom
from lexitally.session import scratch_dir

DOC_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("root", T.StringType()),
        T.StructField("dir", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("codec", T.StringType()),
        T.StructField("line_ending", T.StringType()),
        T.StructField("has_bom", T.BooleanType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)

DOC_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

KEYWORD_SETS_SCHEMA = T.StructType(
    [
        T.StructField("set_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("mode", T.StringType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("keyword_set_id", T.LongType()),
        T.StructField("input_dir", T.StringType()),
        T.StructField("output_dir", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("stages_done", T.IntegerType()),
    ]
)

STAGE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("part_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TOPIC_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("labeler", T.StringType()),
        T.StructField("labeled_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "doc_files": DOC_FILES_SCHEMA,
    "doc_lines": DOC_LINES_SCHEMA,
    "keyword_sets": KEYWORD_SETS_SCHEMA,
    "runs": RUNS_SCHEMA,
    "stage_lines": STAGE_LINES_SCHEMA,
    "topic_labels": TOPIC_LABELS_SCHEMA,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Store:
    """Lazy handles on the tables of one store folder."""

    spark: SparkSession
    base_dir: str

    @cached_property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "doc_files")

    @cached_property
    def lines(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "doc_lines")

    @cached_property
    def keyword_sets(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "keyword_sets")

    @cached_property
    def runs(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "runs")

    @cached_property
    def stage_lines(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "stage_lines")

    @cached_property
    def topic_labels(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "topic_labels")


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan's rows out to ``spark.lexitally.scanPartitions`` partitions, if that is set.

    For small tables stored as one Parquet row group, which a single task reads
    and would match alone.  Leave it unset for large inputs, whose scans have
    many splits: every row would be shuffled.
    """
    n = df.sparkSession.conf.get("spark.lexitally.scanPartitions", None)
    return df.repartition(int(n)) if n and not df.isStreaming else df


def hidden_name(name: Column | str = "name") -> Column:
    """Hadoop-style hidden files: the raw name starts with ``_`` or ``.``."""
    name = F.col(name) if isinstance(name, str) else name
    return name.startswith("_") | name.startswith(".")


def is_visible() -> Column:
    """A listed version that may be read: no tombstone, not hidden, not in a subdirectory."""
    return ~F.col("deleted") & ~hidden_name() & (F.col("dir") == F.col("root"))


def visible_versions(files: DataFrame) -> DataFrame:
    """All readable file versions, current or not, with ``doc_id`` = path."""
    return files.where(is_visible()).withColumn("doc_id", F.col("path"))


RULE_COLUMNS = ("file_id", "root", "dir", "name", "deleted")


def current_files(files: DataFrame, keep: Sequence[str] | None = ()) -> DataFrame:
    """The corpus documents: per path its highest version, if that one is readable.

    One row per document with ``doc_id`` (the path), the columns the corpus
    rules read, and the listing columns named in ``keep`` (``None`` keeps
    all).  Only those columns are read from the listing.  One shuffle of
    the listing on ``path``; ``(path, version)`` is unique, so the
    max-struct pick is deterministic.
    """
    wanted = [c for c in files.columns if c not in ("path", "version")] if keep is None else list(keep)
    cols = list(dict.fromkeys([*RULE_COLUMNS, *wanted]))
    latest = files.groupBy("path").agg(F.max(F.struct("version", *cols)).alias("r"))
    return (
        latest.select("path", "r.*")
        .where(is_visible())
        .withColumn("doc_id", F.col("path"))
    )


def skipped_files(files: DataFrame) -> DataFrame:
    """Every listed version the corpus leaves out, with the first reason that applies.

    ``file_id, path, version, reason``; reason is ``superseded``,
    ``deleted``, ``hidden`` or ``subdirectory``.
    """
    top = F.max("version").over(Window.partitionBy("path"))
    reason = (
        F.when(F.col("version") < F.col("top"), "superseded")
        .when(F.col("deleted"), "deleted")
        .when(hidden_name(), "hidden")
        .when(F.col("dir") != F.col("root"), "subdirectory")
    )
    return (
        files.withColumn("top", top)
        .select("file_id", "path", "version", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def out_of_order_versions(files: DataFrame) -> DataFrame:
    """Versions that arrived after a higher version of the same path had arrived.

    For each row, ``newer_version`` is the highest version of its path with
    a strictly earlier ``arrived_at``.  Solved per path with one window:
    ordered by arrival, the running maximum of versions that arrived
    *strictly* earlier is taken over a range frame that ends just before
    the row's own arrival time.
    """
    w = (
        Window.partitionBy("path")
        .orderBy(F.col("t_us"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    t_us = micros_since_epoch("arrived_at")
    return (
        files.withColumn("t_us", t_us)
        .withColumn("newer", F.max("version").over(w))
        .where(F.col("newer") > F.col("version"))
        .select(
            "file_id", "path", "version", "arrived_at", F.col("newer").alias("newer_version")
        )
    )


def micros_since_epoch(col: str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` column, independent of time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")


def first_line_numbers(lines: DataFrame) -> DataFrame:
    """``file_id, first_line``: the lowest ``line_no`` of each file."""
    return lines.groupBy("file_id").agg(F.min("line_no").alias("first_line"))


def strip_first_line_bom(lines: DataFrame) -> DataFrame:
    """Remove a U+FEFF that starts a file's first line (lowest ``line_no``).

    Only the rare lines that start with U+FEFF are joined with the per-file
    first line number; all other lines pass through untouched, so the text
    itself is never shuffled for this.
    """
    starts = F.col("text").startswith(BOM)
    flagged = lines.where(starts).join(first_line_numbers(lines), "file_id")
    fixed = flagged.withColumn(
        "text",
        F.when(F.col("line_no") == F.col("first_line"), strip_bom(F.col("text"))).otherwise(
            F.col("text")
        ),
    ).drop("first_line")
    return lines.where(~starts | F.col("text").isNull()).unionByName(fixed)


def dealt_by_line(lines: DataFrame) -> DataFrame:
    """``lines`` spread by file and line number.

    After a join on ``file_id`` a grouping by line would stay where the join left
    the rows, a huge file in one task.  Dealt out anew, its lines are shared by all
    tasks, and adaptive execution is free to split the join itself.
    """
    return lines.repartition("file_id", "line_no")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_id, line_no)``; re-delivered copies dropped."""
    return dealt_by_line(lines).dropDuplicates(["file_id", "line_no"])


def lines_once(lines: DataFrame) -> DataFrame:
    """As ``distinct_lines``, but only re-delivered lines move; all others stay where they are read.

    A first pass over the line numbers saves hashes of those that occur again, so the planner
    knows their size and sends them to all tasks if they are few.  Lines whose hashes agree
    by chance are compared by number like any others.
    """
    spark, path = lines.sparkSession, scratch_dir(lines.sparkSession, "repeated-lines")
    keyed = lines.withColumn("_key", F.xxhash64("file_id", "line_no"))
    keyed.groupBy("_key").agg(F.count("*").alias("rows")).where("rows > 1").select("_key").write.parquet(path)
    repeated = spark.read.schema("_key bigint").parquet(path)
    again = keyed.join(repeated, "_key", "left_semi").dropDuplicates(["file_id", "line_no"])
    return keyed.join(repeated, "_key", "left_anti").unionByName(again).drop("_key")


def corpus_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of corpus documents, once each, with ``doc_id``; null text kept."""
    docs = current_files(files).select("file_id", "doc_id")
    return distinct_lines(lines.join(docs, "file_id"))


def corpus_scan(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The corpus as one row per physical line.

    ``doc_id, file_id, line_no, piece, text``: each stored line is split at
    every CR (an empty piece after a final CR is dropped), a byte-order mark
    at the start of a file's first line is removed, null text gives no row.
    """
    docs = current_files(files).select("file_id", "doc_id").join(first_line_numbers(lines), "file_id")
    is_first = F.col("line_no") == F.col("first_line")
    scanned = (
        distinct_lines(lines.where(F.col("text").isNotNull()).join(docs, "file_id"))
        .withColumn("text", F.when(is_first, strip_bom(F.col("text"))).otherwise(F.col("text")))
    )
    pieces = F.split(F.col("text"), "\r", -1)
    return (
        scanned.select("doc_id", "file_id", "line_no", F.posexplode(pieces).alias("piece", "t"), "text")
        .where(~((F.col("piece") == F.size(pieces) - 1) & (F.col("piece") > 0) & (F.col("t") == "")))
        .select(
            "doc_id", "file_id", "line_no", F.col("piece").cast("int").alias("piece"), F.col("t").alias("text")
        )
    )


def ignored_line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """What a corpus scan leaves out of ``doc_lines``, as one row of counts.

    ``null_text`` rows, rows of ``unknown_file`` ids not in the listing, and
    ``redelivered`` copies beyond the first of a ``(file_id, line_no)``.
    """
    per_line = lines.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("text").isNull().cast("long")).alias("nulls")
    )
    per_file = per_line.groupBy("file_id").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.count(F.lit(1)).alias("lines")
    )
    listed = files.select("file_id").distinct().withColumn("listed", F.lit(True))
    zero = F.lit(0)
    return per_file.join(listed, "file_id", "left").agg(
        F.coalesce(F.sum("nulls"), zero).alias("null_text"),
        F.coalesce(F.sum(F.when(F.col("listed").isNull(), F.col("rows"))), zero).alias("unknown_file"),
        F.coalesce(F.sum(F.col("rows") - F.col("lines")), zero).alias("redelivered"),
    )


def redelivery_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivery audit per ``file_id`` seen in ``doc_lines``.

    ``file_id, listed, rows, lines, redelivered, null_lines, late_rows``;
    a row is late when ingested more than 24 hours after the file version
    arrived in the listing (null when the file is not listed).
    """
    arrived = files.select("file_id", "arrived_at")
    rows = lines.select("file_id", "line_no", "ingested_at", F.col("text").isNull().cast("long").alias("null_line"))
    late = F.col("ingested_at") > F.col("arrived_at") + F.expr("INTERVAL 24 HOURS")
    per_line = (
        dealt_by_line(rows.join(arrived, "file_id", "left"))
        .groupBy("file_id", "line_no")
        .agg(
            F.max(F.col("arrived_at").isNotNull()).alias("listed"),
            F.count(F.lit(1)).alias("rows"),
            F.max("null_line").alias("null_line"),
            F.count_if(late).alias("late"),
        )
    )
    return (
        per_line.groupBy("file_id")
        .agg(
            F.max("listed").alias("listed"),
            F.sum("rows").alias("rows"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("null_line").alias("null_lines"),
            F.sum("late").alias("late"),
        )
        .select(
            "file_id",
            "listed",
            "rows",
            "lines",
            (F.col("rows") - F.col("lines")).alias("redelivered"),
            "null_lines",
            F.when(F.col("listed"), F.col("late")).cast("bigint").alias("late_rows"),
        )
    )
