"""Incremental and streaming versions of the counting jobs.

Batch or micro-batch, the same merge functions run; the streaming jobs are
Structured Streaming queries whose ``foreachBatch`` appends a delta named after the
micro-batch, with progress and operator state kept in a checkpoint location in the shared folder.

* ``merge_listing``: per-path counts table kept current as file versions
  arrive: a newer version replaces the path's keywords, a lower version
  changes nothing, a tombstone (or a newest version that is hidden or in a
  subdirectory) removes the path.
* ``stream_line_counts``: whole-word hits per file version as lines
  stream in; re-delivered lines are dropped, however far apart the copies arrive.
* ``stream_dominant_histogram``: listings and lines both change winners; each
  micro-batch looks at the documents it touches, takes one from the old winner and adds
  one to the new.
* ``stream_hourly_hits``: hits per hour of event time, lines that arrive
  more than six hours after their window closed set aside.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.keywords import DEFAULT_KEYWORDS, keyword_array
from lexitally.functions.matching import word_counts
from lexitally.operators.counting import file_counts
from lexitally.operators.ranking import dominant_keyword
from lexitally.session import scratch_dir
from lexitally.sources.store import DOC_FILES_SCHEMA, DOC_LINES_SCHEMA, is_visible, micros_since_epoch
from lexitally.streaming.deltas import DeltaTable, added_up, newest_version
from lexitally.streaming.seen_lines import new_lines
from lexitally.streaming.snapshots import read_snapshot, write_snapshot


def version_file_counts(lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """``file_id, keyword, n``: whole-word hits of every file version's distinct lines."""
    per_file = file_counts(lines, list(keywords), "word")
    return per_file.select("file_id", F.element_at(keyword_array(keywords), F.col("k") + 1).alias("keyword"), "n")


def _state(spark: SparkSession, state_dir: str) -> DeltaTable:
    """Per path, one row without keyword for the highest version, and one per keyword if that is visible."""
    schema = "path string, keyword string, n bigint, version int, file_id bigint, visible boolean"
    return DeltaTable(spark, f"{state_dir}/state", schema, newest_version)


def newest_arrivals(arrivals: DataFrame, *keys: str) -> DataFrame:
    """``keys..., path, version, file_id, visible``: the highest version of each path in a batch, or in each by ``keys``."""
    newest = F.max(F.struct("version", "file_id", is_visible().alias("visible"))).alias("r")
    return arrivals.groupBy(*keys, "path").agg(newest).select(*keys, "path", "r.*")


def state_rows(arrivals: DataFrame, counts: DataFrame, *keys: str) -> DataFrame:
    """What a batch of listing rows, or each by ``keys``, adds to the state: only its own paths."""
    newest = newest_arrivals(arrivals, *keys)
    none = [F.lit(None).cast("string").alias("keyword"), F.lit(None).cast("bigint").alias("n")]
    columns = (*keys, "path", "keyword", "n", "version", "file_id", "visible")
    markers = newest.select("*", *none).select(*columns)
    hits = newest.where("visible").join(counts, "file_id").select(*columns)
    return markers.unionByName(hits)


def merge_listing(spark: SparkSession, state_dir: str, arrivals: DataFrame, counts: DataFrame, version: int) -> None:
    """Merge one batch of listing rows into the state table as delta ``version``.

    ``counts`` gives ``file_id, keyword, n`` for any file version.  Earlier state is not
    read: reading the table picks each path's highest version.
    """
    _state(spark, state_dir).append(state_rows(arrivals, counts), f"{version:020d}")


def counts_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """``path, keyword, n, version``: the current per-path keyword counts."""
    return _state(spark, state_dir).read().where("keyword is not null").select("path", "keyword", "n", "version")


def counts_upsert(spark: SparkSession, files: DataFrame, lines: DataFrame, state_dir: str) -> DataFrame:
    """Merge the listing day by day (UTC day of ``arrived_at``, in order); returns the final table.

    Every day's rows are worked out together and saved by day, so each merge reads and writes those of
    its own day only.
    """
    dated, state = files.withColumn("day", F.to_date("arrived_at")), _state(spark, state_dir)
    path = scratch_dir(spark, "daily-rows")
    state_rows(dated, version_file_counts(lines), "day").hint("rebalance", "day").write.partitionBy("day").parquet(path)
    rows = spark.read.schema(f"{state.schema}, day date").parquet(path)
    days = [r["day"] for r in dated.select("day").distinct().orderBy("day").collect()]
    for i, day in enumerate(days):
        state.append(rows.where(F.col("day") == F.lit(day)).drop("day"), f"{i:020d}")
    return counts_table(spark, state_dir)


def run_listing_stream(
    spark: SparkSession,
    listing_dir: str,
    lines: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Run the listing merge as a stream over Parquet files in ``listing_dir``.

    Processes what is there and stops (``availableNow``); run it again
    after more files arrive and it resumes from ``checkpoint_dir`` without
    losing or repeating a merge.  Returns the counts table.
    """
    counts = version_file_counts(lines).checkpoint(eager=True)
    stream = (
        spark.readStream.schema(DOC_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(listing_dir)
    )
    q = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_listing(spark, state_dir, df, counts, bid))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return counts_table(spark, state_dir)


def _matched(lines_stream: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``file_id, line_no, ingested_at, counts`` of lines that come for the first time, matched before they move."""
    counts = word_counts("text", list(keywords)).alias("counts")
    return new_lines(lines_stream.select("file_id", "line_no", "ingested_at", counts))


def _hits(matched: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``file_id, keyword, n`` summed over the lines of one micro-batch."""
    hits = matched.select("file_id", F.posexplode("counts").alias("k", "n")).where("n > 0")
    keyword = F.element_at(keyword_array(keywords), F.col("k") + 1).alias("keyword")
    return hits.groupBy("file_id", keyword).agg(F.sum("n").alias("n"))


def _line_counts(spark: SparkSession, path: str) -> DeltaTable:
    return DeltaTable(spark, path, "file_id bigint, keyword string, n bigint", added_up("file_id", "keyword"))


def _line_stream(spark: SparkSession, lines_dir: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(DOC_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(lines_dir)


def stream_line_counts(
    spark: SparkSession,
    lines_dir: str,
    files: DataFrame,
    table: str,
    checkpoint_dir: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    files_per_batch: int = 1,
) -> DataFrame:
    """Whole-word hits per visible file version as lines stream in; returns ``file_id, path, keyword, n``.

    Each micro-batch adds the hits of its new lines to the table ``table`` as a delta.
    """
    counts = _line_counts(spark, table)
    q = (
        _matched(_line_stream(spark, lines_dir, files_per_batch), keywords)
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, bid: counts.append(_hits(df, keywords), f"{bid:020d}"))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    visible = files.where(is_visible()).select("file_id", "path")
    return counts.read().join(visible, "file_id").select("file_id", "path", "keyword", "n")


@dataclass(frozen=True)
class WinnerState:
    """Newest versions, hits per file version, and ``path, keyword, n`` whose ``n`` add up to 1 for a path's winner."""

    versions: DeltaTable
    counts: DeltaTable
    winners: DeltaTable

    @classmethod
    def under(cls, spark: SparkSession, path: str) -> WinnerState:
        schema = "path string, version int, file_id bigint, visible boolean"
        return cls(
            DeltaTable(spark, f"{path}/versions", schema, newest_version),
            _line_counts(spark, f"{path}/file_counts"),
            DeltaTable(spark, f"{path}/winners", "path string, keyword string, n bigint", added_up("path", "keyword")),
        )

    def change(self, paths: DataFrame, name: str) -> None:
        """Append what changes for ``paths``: one less for the old winner, one more for the new."""
        current = self.versions.read().where("visible").join(paths, "path", "left_semi").select("file_id", "path")
        new = dominant_keyword(self.counts.read().join(current, "file_id"), doc="path").select("path", "keyword", F.lit(1).alias("n"))
        old = self.winners.read(without=name).join(paths, "path", "left_semi").select("path", "keyword", (-F.col("n")).alias("n"))
        changes = old.unionByName(new).groupBy("path", "keyword").agg(F.sum("n").alias("n")).where("n != 0")
        self.winners.append(changes, name)

    def histogram(self) -> DataFrame:
        """``keyword, n_docs`` of the documents seen so far."""
        return self.winners.read().groupBy("keyword").agg(F.sum("n").alias("n_docs"))


def stream_dominant_histogram(
    spark: SparkSession,
    listing_dir: str,
    lines_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep the dominant histogram current while listings and lines stream in.

    Processes what is there and stops; run again after more files arrive, it resumes from
    ``checkpoint_dir``.  Newer versions, tombstones and further lines take a document from its old
    winner and give it to the new one; other documents are left alone.  Returns the current histogram.
    """
    state = WinnerState.under(spark, state_dir)

    def on_listing(df: DataFrame, bid: int) -> None:
        name = f"listing-{bid:020d}"
        state.versions.append(newest_arrivals(df), name)
        state.change(df.select("path").distinct(), name)

    def on_lines(df: DataFrame, bid: int) -> None:
        name = f"lines-{bid:020d}"
        state.counts.append(_hits(df, DEFAULT_KEYWORDS), name)
        # Read back rather than worked out again: the files whose hits this batch changed.
        touched = spark.read.parquet(f"{state.counts.path}/delta/{name}").select("file_id").distinct()
        state.change(state.versions.read().join(touched, "file_id").select("path"), name)

    listing = spark.readStream.schema(DOC_FILES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(listing_dir)
    lines = _matched(_line_stream(spark, lines_dir, files_per_batch), DEFAULT_KEYWORDS)
    for stream, on_batch, name in ((listing, on_listing, "listing"), (lines, on_lines, "lines")):
        q = (
            stream.writeStream.outputMode("append")
            .foreachBatch(on_batch)
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
    return state.histogram()


WINDOWS_SCHEMA = "window_start timestamp, keyword string, hits bigint"


def hourly_windows(spark: SparkSession, state_dir: str) -> DeltaTable:
    """``window_start, keyword, n``: hits of each hour so far."""
    schema = WINDOWS_SCHEMA.replace("hits", "n")
    return DeltaTable(spark, f"{state_dir}/windows", schema, added_up("window_start", "keyword"))


def stream_hourly_hits(
    spark: SparkSession,
    lines_dir: str,
    files: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    files_per_batch: int = 1,
) -> DataFrame:
    """Hits per one-hour event-time window; returns ``window_start, keyword, hits``.

    Event time is the ``modified_at`` of the line's file version; a line is
    late, and set aside in ``state_dir/late`` with its lateness, when it was
    ingested more than six hours after its window ended.  Lateness depends
    only on the row, so the result does not depend on how the stream is
    cut into micro-batches.  Hits are added to ``state_dir/windows``; the arrival clock (latest ``ingested_at`` seen)
    is kept with them, and a window is appended once to
    ``state_dir/emitted`` when the clock passes its end plus six hours,
    after which no line can change it.
    """
    windows = hourly_windows(spark, state_dir)
    visible = files.where(is_visible()).select("file_id", F.timestamp_micros(micros_since_epoch("modified_at")).alias("event_time"))
    rows = _matched(_line_stream(spark, lines_dir, files_per_batch), keywords).join(visible, "file_id")
    rows = rows.withColumn("window_start", F.window("event_time", "1 hour").start)
    arrived = F.timestamp_micros(micros_since_epoch("ingested_at"))
    lateness = (F.unix_micros(arrived) - F.unix_micros("window_start")) / 1_000_000 - 3600
    rows = rows.withColumn("lateness_s", lateness).withColumn("arrived", arrived)

    def on_batch(df: DataFrame, bid: int) -> None:
        df, name = df.persist(), f"{bid:020d}"
        late = df.where(F.col("lateness_s") > 6 * 3600).select("file_id", "line_no", "window_start", "lateness_s")
        late.write.mode("overwrite").parquet(f"{state_dir}/late/batch={bid}")
        clock_prev = read_snapshot(spark, f"{state_dir}/clock", "arrived timestamp", before=bid)
        write_snapshot(clock_prev.unionByName(df.select("arrived")).agg(F.max("arrived").alias("arrived")), f"{state_dir}/clock", bid)
        hits = df.where(F.col("lateness_s") <= 6 * 3600).select("window_start", F.posexplode("counts").alias("k", "n")).where("n > 0")
        keyword = F.element_at(keyword_array(keywords), F.col("k") + 1).alias("keyword")
        windows.append(hits.groupBy("window_start", keyword).agg(F.sum("n").alias("n")), name)
        df.unpersist()
        now = read_snapshot(spark, f"{state_dir}/clock", "arrived timestamp").first()["arrived"]
        done = read_snapshot(spark, f"{state_dir}/emitted", WINDOWS_SCHEMA, before=bid)
        closed = windows.read().withColumnRenamed("n", "hits").where(
            F.lit(now).isNotNull()
            & ((F.col("window_start").cast("long") + 3600 + 6 * 3600) < F.lit(now).cast("long"))
        )
        fresh = closed.join(done.select("window_start", "keyword"), ["window_start", "keyword"], "left_anti")
        write_snapshot(done.unionByName(fresh), f"{state_dir}/emitted", bid)

    q = (
        rows.writeStream.outputMode("append")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/windows")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return windows.read().withColumnRenamed("n", "hits")
