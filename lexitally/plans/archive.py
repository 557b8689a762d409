"""Jobs over earlier runs: their saved stage text, resumption and audits.

Earlier runs of the two reports saved up to three stages as text
(``stage_lines``): counts; winners or profiles; a histogram.  These jobs
load that text back as typed rows, finish runs that stopped partway, and
check finished runs for consistency, all without rescanning the archived
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.keywords import DEFAULT_KEYWORDS
from lexitally.operators.ranking import (
    dominant_histogram,
    dominant_keyword,
    keyword_profile,
    rank_signature,
    signature_histogram,
)
from lexitally.plans.corpus import word_counts_of
from lexitally.session import scratch_dir
from lexitally.sources.stage_text import (
    Parsed,
    checked_lines,
    histogram_lines,
    parse_counts,
    parse_histograms,
    parse_profiles,
    parse_winners,
    profile_lines,
    winner_lines,
)
from lexitally.sources.store import Store


def stages_saved(stage_lines: DataFrame) -> DataFrame:
    """``run_id, has_counts, has_middle, has_histogram, has_winners, ...`` per run with any line."""
    s = F.col("stage")
    return stage_lines.groupBy("run_id").agg(
        F.max(s == "counts").alias("has_counts"),
        F.max(s == "winners").alias("has_winners"),
        F.max(s == "profiles").alias("has_profiles"),
        F.max(s == "winner_histogram").alias("has_winner_histogram"),
        F.max(s == "signature_histogram").alias("has_signature_histogram"),
        F.max(s.isin("winners", "profiles")).alias("has_middle"),
        F.max(s.isin("winner_histogram", "signature_histogram")).alias("has_histogram"),
    )


def _eligible(store: Store, job: str, need: str, absent: list[str]) -> DataFrame:
    """Run ids of ``job`` that saved stage ``need`` but none of ``absent``."""
    saved = stages_saved(store.stage_lines)
    cond = F.col(f"has_{need}")
    for a in absent:
        cond = cond & ~F.col(f"has_{a}")
    runs = store.runs.where(F.col("job") == job).select("run_id")
    return runs.join(saved.where(cond), "run_id").select("run_id")


# ---------------------------------------------------------------- loading


def _good(spark: SparkSession, parsed: Parsed, quarantine_dir: str | None) -> DataFrame:
    """The good rows; bad lines and their reasons are saved as Parquet, by default in a new shared folder."""
    parsed.bad.write.mode("errorifexists").parquet(quarantine_dir or scratch_dir(spark, "quarantine"))
    return parsed.good


def saved_counts(spark: SparkSession, store_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``run_id, doc_id, keyword, n`` from saved counts lines; bad lines are set aside."""
    return _good(spark, parse_counts(Store(spark, store_dir).stage_lines), quarantine_dir)


def saved_winners(spark: SparkSession, store_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``run_id, part_file, line_no, keyword, n`` from saved winners lines; bad lines are set aside."""
    return _good(spark, parse_winners(Store(spark, store_dir).stage_lines), quarantine_dir)


def saved_profiles(spark: SparkSession, store_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``run_id, doc_id, keyword, n`` from saved profile lines; bad lines are set aside."""
    return _good(spark, parse_profiles(Store(spark, store_dir).stage_lines), quarantine_dir)


def saved_histograms(spark: SparkSession, store_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``run_id, stage, signature, n_docs`` from saved histograms; bad lines are set aside."""
    return _good(spark, parse_histograms(Store(spark, store_dir).stage_lines), quarantine_dir)


def quarantined_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every bad saved line of every stage, with its reason."""
    return checked_lines(Store(spark, store_dir).stage_lines).where("reason is not null")


# ---------------------------------------------------------------- resuming


def resumable_runs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Runs that stopped after stage 1 or 2, with the stage to restart from."""
    s = Store(spark, store_dir)
    level = F.max(
        F.when(F.col("stage") == "counts", 1)
        .when(F.col("stage").isin("winners", "profiles"), 2)
        .when(F.col("stage").isin("winner_histogram", "signature_histogram"), 3)
    )
    saved = s.stage_lines.groupBy("run_id").agg(level.cast("int").alias("last_stage"))
    runs = s.runs.where(F.col("status").isNull() | (F.col("status") != "running"))
    nxt = (
        F.when((F.col("job") == "dominant") & (F.col("last_stage") == 1), "winners")
        .when((F.col("job") == "dominant") & (F.col("last_stage") == 2), "winner_histogram")
        .when((F.col("job") == "same_rank") & (F.col("last_stage") == 1), "profiles")
        .when((F.col("job") == "same_rank") & (F.col("last_stage") == 2), "signature_histogram")
    )
    return (
        runs.join(saved, "run_id")
        .where(F.col("last_stage").isin(1, 2))
        .select("run_id", "job", "last_stage", nxt.alias("next_stage"))
    )


def _save_by_run(lines: DataFrame, key: str, path: str) -> None:
    """Save ``line`` text under ``path/run_id=<id>/``, sorted by ``key`` within each file."""
    ordered = lines.sortWithinPartitions("run_id", key).select("run_id", "line")
    ordered.write.mode("errorifexists").partitionBy("run_id").text(path)


def _save_histogram(histogram: DataFrame, stage: str, out: str) -> DataFrame:
    """Save the last stage of each run and return it."""
    done = histogram.checkpoint()
    _save_by_run(histogram_lines(done, stage, keep=("run_id",)), "label", f"{out}/{stage}")
    return done


def _resumed(parsed: Parsed, runs: DataFrame, out: str) -> DataFrame:
    """The good rows of ``runs``; their bad lines go to ``out/quarantine`` as Parquet."""
    parsed.bad.join(runs, "run_id", "left_semi").write.mode("errorifexists").parquet(f"{out}/quarantine")
    return parsed.good.join(runs, "run_id", "left_semi")


def _output(spark: SparkSession, output_dir: str | None) -> str:
    fresh = scratch_dir(spark, "resumed")  # also makes the shared folder known for checkpoints
    return output_dir or fresh


def dominant_resume_from_counts(spark: SparkSession, store_dir: str, output_dir: str | None = None) -> DataFrame:
    """``run_id, keyword, n_docs`` for dominant runs that saved only their counts.

    Like every resumption it saves the missing stages as text in
    ``output_dir/<stage>/run_id=<id>/`` (by default a new folder in the shared
    one) and bad input lines in ``output_dir/quarantine``; the saved input is
    only read.
    """
    s, out = Store(spark, store_dir), _output(spark, output_dir)
    runs = _eligible(s, "dominant", "counts", ["winners", "winner_histogram"])
    counts = _resumed(parse_counts(s.stage_lines), runs, out)
    winners = dominant_keyword(counts, keys=("run_id",)).checkpoint()
    _save_by_run(winner_lines(winners, keep=("run_id",)), "doc_id", f"{out}/winners")
    return _save_histogram(dominant_histogram(winners, keys=("run_id",)), "winner_histogram", out)


def dominant_resume_from_winners(spark: SparkSession, store_dir: str, output_dir: str | None = None) -> DataFrame:
    """``run_id, keyword, n_docs`` for dominant runs that saved winners but no histogram."""
    s, out = Store(spark, store_dir), _output(spark, output_dir)
    runs = _eligible(s, "dominant", "winners", ["winner_histogram"])
    winners = _resumed(parse_winners(s.stage_lines, check_count=False), runs, out)
    histogram = winners.groupBy("run_id", "keyword").agg(F.count(F.lit(1)).alias("n_docs"))
    return _save_histogram(histogram, "winner_histogram", out)


def same_rank_resume_from_counts(spark: SparkSession, store_dir: str, output_dir: str | None = None) -> DataFrame:
    """``run_id, signature, n_docs`` for ordering runs that saved only their counts."""
    s, out = Store(spark, store_dir), _output(spark, output_dir)
    runs = _eligible(s, "same_rank", "counts", ["profiles", "signature_histogram"])
    counts = _resumed(parse_counts(s.stage_lines), runs, out).checkpoint()
    profiles = counts.groupBy("run_id", "doc_id").agg(
        F.sort_array(F.collect_list(F.struct("keyword", "n"))).alias("profile")
    )
    _save_by_run(profile_lines(profiles, keep=("run_id",)), "doc_id", f"{out}/profiles")
    return _save_histogram(signature_histogram(rank_signature(counts, keys=("run_id",)), keys=("run_id",)), "signature_histogram", out)


def same_rank_resume_from_profiles(spark: SparkSession, store_dir: str, output_dir: str | None = None) -> DataFrame:
    """``run_id, signature, n_docs`` for ordering runs that saved profiles but no histogram."""
    s, out = Store(spark, store_dir), _output(spark, output_dir)
    runs = _eligible(s, "same_rank", "profiles", ["signature_histogram"])
    counts = _resumed(parse_profiles(s.stage_lines), runs, out)
    return _save_histogram(signature_histogram(rank_signature(counts, keys=("run_id",)), keys=("run_id",)), "signature_histogram", out)


# ---------------------------------------------------------------- audits


def stage_consistency_check(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per run: documents counted, bad lines, and whether the saved histogram holds up.

    The histogram is recomputed from the run's good counts lines with the
    report's own rule (winners for ``dominant``, signatures for
    ``same_rank``) and compared with the saved one as a set of
    ``(signature, n_docs)`` by a full outer join.
    """
    s = Store(spark, store_dir)
    sl = s.stage_lines
    saved = stages_saved(sl)
    counts = parse_counts(sl).good
    counts_docs = counts.groupBy("run_id").agg(F.countDistinct("doc_id").alias("counts_docs"))
    is_middle = F.col("stage").isin("winners", "profiles")
    lines = checked_lines(sl).groupBy("run_id").agg(
        F.count("reason").alias("bad_lines"),
        F.sum(F.when(is_middle & F.col("reason").isNull(), 1)).alias("middle_lines"),
    )
    hist = parse_histograms(sl).good
    hist_docs = hist.groupBy("run_id").agg(F.sum("n_docs").alias("histogram_docs"))

    jobs = s.runs.select("run_id", "job")
    cj = counts.join(jobs, "run_id")
    dom = dominant_histogram(
        dominant_keyword(cj.where(F.col("job") == "dominant"), keys=("run_id",)), keys=("run_id",)
    ).select("run_id", F.array("keyword").alias("signature"), "n_docs")
    rank = signature_histogram(
        rank_signature(cj.where(F.col("job") == "same_rank"), keys=("run_id",)), keys=("run_id",)
    )
    recomputed = dom.unionByName(rank).withColumn("r", F.lit(1))
    saved_hist = hist.select("run_id", "signature", "n_docs").withColumn("h", F.lit(1))
    diff = recomputed.join(saved_hist, ["run_id", "signature", "n_docs"], "full").groupBy("run_id").agg(
        F.sum(F.when(F.col("r").isNull() | F.col("h").isNull(), 1).otherwise(0)).alias("diffs")
    )

    out = (
        s.runs.select("run_id")
        .join(saved, "run_id", "left")
        .join(counts_docs, "run_id", "left")
        .join(lines, "run_id", "left")
        .join(hist_docs, "run_id", "left")
        .join(diff, "run_id", "left")
    )
    has_counts = F.coalesce(F.col("has_counts"), F.lit(False))
    has_hist = F.coalesce(F.col("has_histogram"), F.lit(False))
    return out.select(
        "run_id",
        F.when(has_counts, F.coalesce("counts_docs", F.lit(0))).cast("bigint").alias("counts_docs"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        F.col("middle_lines").cast("bigint").alias("middle_lines"),
        F.col("histogram_docs").cast("bigint").alias("histogram_docs"),
        F.when(has_counts & has_hist, F.coalesce(F.col("diffs"), F.lit(0)) == 0).alias("matches"),
        (has_counts & F.coalesce("has_middle", F.lit(False)) & has_hist).alias("complete"),
    )


def archive_repair(spark: SparkSession, store_dir: str, output_dir: str | None = None) -> DataFrame:
    """``run_id, signature, saved_docs, right_docs``: each run's saved histogram beside the right one.

    The right one is worked out again from the run's saved counts, if none of their lines is bad.
    ``output_dir`` (by default a new folder in the shared one) gets the right ``winners`` or ``profiles``
    and histogram of each run, in ``<stage>/run_id=<id>/``, and in ``unrepaired`` the runs with
    bad counts lines.  The saved stages are only read.
    """
    s, out = Store(spark, store_dir), _output(spark, output_dir)
    is_dominant = F.col("job") == "dominant"
    own = F.when(is_dominant, F.col("has_winner_histogram")).otherwise(F.col("has_signature_histogram"))
    runs = s.runs.join(stages_saved(s.stage_lines), "run_id").where(own).select("run_id", "job")
    parsed = parse_counts(s.stage_lines)
    spoiled = parsed.bad.groupBy("run_id").agg(F.count("*").alias("bad_lines"))
    runs.join(spoiled, "run_id").write.mode("errorifexists").parquet(f"{out}/unrepaired")
    counts = parsed.good.join(runs, "run_id").join(spoiled, "run_id", "left_anti").checkpoint()

    winners = dominant_keyword(counts.where(is_dominant), keys=("run_id",)).checkpoint()
    _save_by_run(winner_lines(winners, keep=("run_id",)), "doc_id", f"{out}/winners")
    won = _save_histogram(dominant_histogram(winners, keys=("run_id",)), "winner_histogram", out)
    ranked = counts.where(~is_dominant)
    _save_by_run(profile_lines(keyword_profile(ranked, keys=("run_id",)), keep=("run_id",)), "doc_id", f"{out}/profiles")
    orders = _save_histogram(signature_histogram(rank_signature(ranked, keys=("run_id",)), keys=("run_id",)), "signature_histogram", out)

    right = won.select("run_id", F.array("keyword").alias("signature"), "n_docs").union(orders)
    stage = F.when(is_dominant, "winner_histogram").otherwise("signature_histogram").alias("stage")
    repaired = counts.select("run_id", stage).distinct()
    saved = parse_histograms(s.stage_lines).good.join(repaired, ["run_id", "stage"], "left_semi")
    both = saved.select("run_id", "signature", F.col("n_docs").alias("saved_docs")).join(
        right.withColumnRenamed("n_docs", "right_docs"), ["run_id", "signature"], "full"
    )
    return both.select("run_id", "signature", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("saved_docs", "right_docs")])


def combined_archive_dominant_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """``keyword, n_docs, archived_docs``: the corpus plus successful archived runs.

    Archived documents come from the saved counts of successful dominant
    runs over the default keyword list; a document saved by several runs
    counts once, from its latest run.
    """
    s = Store(spark, store_dir)
    runs = s.runs.where(
        (F.col("status") == "succeeded") & (F.col("job") == "dominant") & (F.col("keyword_set_id") == 1)
    ).select("run_id")
    archived = parse_counts(s.stage_lines).good.join(runs, "run_id", "left_semi")
    latest = archived.groupBy("doc_id").agg(F.max("run_id").alias("run_id"))
    archived = archived.join(latest, ["doc_id", "run_id"]).select(
        "doc_id", "keyword", "n", F.lit(1).alias("archived")
    )
    current = word_counts_of(s, DEFAULT_KEYWORDS).select("doc_id", "keyword", "n", F.lit(0).alias("archived"))
    both = current.unionByName(archived)
    winners = dominant_keyword(both, keys=("archived",))
    return winners.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("archived").cast("bigint").alias("archived_docs")
    )
