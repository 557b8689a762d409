"""Both reports for every past day, each as the corpus stood at the end of that day.

No day is computed by itself.  A document keeps its winner and its ordering from one change to the
next, so each such stretch adds one to its label on its first day and takes it away behind its last;
running totals over the days give all histograms at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.keywords import DEFAULT_KEYWORDS, normalize_keywords
from lexitally.operators.counting import row_hits
from lexitally.operators.ranking import signature_of
from lexitally.session import scratch_dir
from lexitally.sources.store import Store, is_visible

HISTORY_SCHEMA = "label array<string>, n_docs bigint, day date, report string"


def daily_file_hits(lines: DataFrame, keywords: Sequence[str], mode: str) -> DataFrame:
    """``file_id, day, k, n``: hits of the lines that a file version gained on a day; copies count on the first."""
    dated = lines.select("file_id", "line_no", "text", F.to_date("ingested_at").alias("day"))
    hits = row_hits(dated, ["file_id", "line_no", "day"], "text", keywords, mode)
    once = hits.groupBy("file_id", "line_no", "k").agg(F.min("day").alias("day"), F.max("n").alias("n"))
    return once.groupBy("file_id", "day", "k").agg(F.sum("n").alias("n"))


def current_spells(files: DataFrame) -> DataFrame:
    """``path, file_id, since, until``: the days on which a version was its path's highest, if it may be read."""
    top = F.max(F.struct("version", "file_id", is_visible().alias("visible"))).alias("top")
    arrivals = files.groupBy("path", F.to_date("arrived_at").alias("since")).agg(top)
    by_day = Window.partitionBy("path").orderBy("since")
    highest = arrivals.select("path", "since", F.max("top").over(by_day).alias("top"), F.lead("since").over(by_day).alias("until"))
    return highest.where("top.visible").select("path", "top.file_id", "since", "until")


def label_history(files: DataFrame, lines: DataFrame, keywords: Sequence[str], mode: str) -> DataFrame:
    """``label, since, until, n_docs``: how many documents had a label, from one change to the next.

    ``mode`` ``word`` labels a document with its winner, ``substring`` with its keyword ordering.
    """
    keywords = normalize_keywords(keywords, mode)
    hits = daily_file_hits(lines, keywords, mode).join(current_spells(files), "file_id")
    # Lines that came before a version was the highest count from then on.
    hits = hits.where("until is null or day < until").withColumn("day", F.greatest("day", "since"))
    gained = hits.groupBy("path", "since", "until", "day").agg(
        *[F.sum(F.when(F.col("k") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(len(keywords))]
    )
    so_far = Window.partitionBy("path", "since").orderBy("day")

    def item(k: int, keyword: str) -> Column:
        return F.struct(F.sum(f"n{k}").over(so_far).alias("n"), F.lit(keyword).alias("keyword"))

    counts = F.array(*[item(k, keyword) for k, keyword in enumerate(keywords)]).alias("counts")
    states = gained.select("day", F.coalesce(F.lead("day").over(so_far), "until").alias("until"), counts)
    states = states.withColumn("counts", F.sort_array(F.filter("counts", lambda c: c["n"] > 0)))
    best = F.array_min(F.transform("counts", lambda c: F.struct((-c["n"]).alias("less"), c["keyword"].alias("keyword"))))
    label = F.array(best["keyword"]) if mode == "word" else signature_of(F.col("counts"))

    ends = F.array(F.struct(F.col("day").alias("since"), F.lit(1).alias("n")), F.struct(F.col("until").alias("since"), F.lit(-1).alias("n")))
    changes = states.select(label.alias("label"), F.inline(ends)).where("since is not null")
    changes = changes.groupBy("label", "since").agg(F.sum("n").alias("n"))
    by_day = Window.partitionBy("label").orderBy("since")  # at most one row per day
    return changes.select("label", "since", F.lead("since").over(by_day).alias("until"), F.sum("n").over(by_day).alias("n_docs"))


def save_history(files: DataFrame, lines: DataFrame, path: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> None:
    """Save each day's two histograms under ``path/day=.../report=...``.

    A day is one on which a file arrived or a line was delivered.  Saving a day again replaces
    its own two histograms and no others.
    """
    days = files.select(F.to_date("arrived_at").alias("day")).union(lines.select(F.to_date("ingested_at"))).distinct()
    for report, mode in (("dominant", "word"), ("same_rank", "substring")):
        spells = label_history(files, lines, keywords, mode).where("n_docs > 0")
        # A spell that still lasts ends with the last day there is.
        held = spells.join(days, (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
        rows = held.select("label", "n_docs", "day", F.lit(report).alias("report"))
        writer = rows.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day", "report").parquet(path)


def daily_report_history(spark: SparkSession, store_dir: str, history_dir: str | None = None) -> DataFrame:
    """``day, report, label, n_docs`` of every day, read back from the saved history."""
    s, path = Store(spark, store_dir), history_dir or scratch_dir(spark, "report-history")
    save_history(s.files, s.lines, path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select("day", "report", "label", "n_docs")
