"""Saved stage text: the tab-separated lines a report writes after each stage.

Layouts, one line per record:

================  ==========================================
counts            ``PATH/KEYWORD<TAB>N``
winners           ``KEYWORD-N<TAB>KEYWORD-N`` (no document)
winner_histogram  ``KEYWORD<TAB>DOCS``
profiles          ``PATH<TAB>KEYWORD-N,KEYWORD-N,``
signature_hist.   ``KEYWORD,KEYWORD,<TAB>DOCS``
================  ==========================================

Readers take saved lines as rows (``run_id, stage, part_file, line_no,
line``, the ``stage_lines`` table, or the output of ``read_text_stage``) and
return a :class:`Parsed` pair: typed good rows and a quarantine of bad lines
with a reason.  Parsing is plain column expressions, so it scales with the
number of lines and never gathers a run in one place.

Writers turn typed rows back into lines and save them with Spark's text
sink, sorted by key within each output file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_INT = 2147483647
MAX_LONG = 2**63 - 1
STAGE_KINDS = ("counts", "winners", "winner_histogram", "profiles", "signature_histogram")
STAGE_KEYS = ["run_id", "stage", "part_file", "line_no"]


@dataclass
class Parsed:
    """Typed rows from good lines and the bad lines set aside."""

    good: DataFrame
    bad: DataFrame


def java_trim(c: Column) -> Column:
    """Strip leading and trailing characters up to U+0020, as Java's ``String.trim``."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def parse_int(c: Column, low: int = 1, high: int = MAX_INT) -> Column:
    """``c`` as a bigint when it is a decimal integer in ``[low, high]``, else null."""
    value = F.when(c.rlike(r"^[+-]?[0-9]{1,38}$"), c.try_cast("decimal(38,0)"))
    return F.when((value >= low) & (value <= high), value.cast("bigint"))


def clean_lines(stage_lines: DataFrame, stages: list[str]) -> DataFrame:
    """Rows of the given stages, re-deliveries dropped, trailing CR removed, empty lines skipped."""
    rows = stage_lines.where(F.col("stage").isin(*stages)).dropDuplicates(STAGE_KEYS)
    rows = rows.withColumn("text", F.regexp_replace("line", r"\r\z", ""))
    return rows.where(F.col("text") != "")


def _first_fault(*checks: tuple[Column, str]) -> Column:
    """The name of the first check that does not hold; null when all do."""
    fault = F.lit(None).cast("string")
    for holds, name in reversed(checks):
        fault = F.when(holds, fault).otherwise(name)
    return fault


def _split(rows: DataFrame, fields: list[Column], fault: Column) -> tuple[DataFrame, DataFrame]:
    """Good rows with their typed ``fields``, and bad rows with the reason."""
    good = rows.where(fault.isNull()).select("*", *fields)
    bad = rows.where(fault.isNotNull()).select(
        "run_id", "stage", "part_file", "line_no", "line", fault.alias("reason")
    )
    return good, bad


def _before_after_last(c: Column, sep: str) -> tuple[Column, Column, Column]:
    """``(has_sep, before, after)`` around the last ``sep`` in ``c``."""
    idx = F.locate(sep, F.reverse(c))
    has = idx > 0
    pos = F.length(c) - idx + 1
    before = F.when(has, F.substring(c, F.lit(1), pos - 1))
    after = F.when(has, F.substr(c, pos + 1))
    return has, before, after


def _before_after_first(c: Column, sep: str) -> tuple[Column, Column, Column]:
    """``(has_sep, before, after)`` around the first ``sep`` in ``c``."""
    idx = F.locate(sep, c)
    has = idx > 0
    return has, F.when(has, F.substring(c, F.lit(1), idx - 1)), F.when(has, F.substr(c, idx + 1))


def _counts_fields(text: Column, largest: int = MAX_INT) -> tuple[list[Column], Column]:
    has_tab, key, num = _before_after_last(text, "\t")
    has_slash, doc, keyword = _before_after_last(key, "/")
    n = parse_int(java_trim(num), high=largest)
    fault = _first_fault(
        (has_tab, "no_tab"), (has_slash, "no_slash"), (keyword != "", "empty_keyword"), (n.isNotNull(), "bad_count")
    )
    return [doc.alias("doc_id"), keyword.alias("keyword"), n.alias("n")], fault


def _winners_fields(text: Column, check_count: bool = True, largest: int = MAX_INT) -> tuple[list[Column], Column]:
    has_tab, first, _ = _before_after_first(text, "\t")
    has_dash, keyword, num = _before_after_first(first, "-")
    n = parse_int(java_trim(num), high=largest)
    count_ok = n.isNotNull() if check_count else F.lit(True)
    fault = _first_fault((has_tab, "no_tab"), (has_dash, "no_dash"), (count_ok, "bad_count"))
    return [keyword.alias("keyword"), n.alias("n")], fault


def _profiles_fields(text: Column, largest: int = MAX_INT) -> tuple[list[Column], Column]:
    has_tab, doc, listed = _before_after_last(text, "\t")
    items = F.transform(
        F.filter(F.split(F.coalesce(listed, F.lit("")), ",", -1), lambda x: x != ""),
        lambda x: F.struct(
            F.substring_index(x, "-", 1).alias("keyword"),
            F.when(F.locate("-", x) > 0, parse_int(java_trim(F.substr(x, F.locate("-", x) + 1)), high=largest)).alias("n"),
        ),
    )
    items_ok = F.forall(items, lambda x: x["n"].isNotNull() & (x["keyword"] != ""))
    return [doc.alias("doc_id"), items.alias("items")], _first_fault((has_tab, "no_tab"), (items_ok, "bad_item"))


def _histograms_fields(text: Column, largest: int = MAX_INT) -> tuple[list[Column], Column]:
    has_tab, label, num = _before_after_last(text, "\t")
    n = parse_int(java_trim(num), low=0, high=largest)
    signature = F.filter(F.split(F.coalesce(label, F.lit("")), ",", -1), lambda x: x != "")
    fault = _first_fault((has_tab, "no_tab"), (n.isNotNull(), "bad_count"))
    return [signature.alias("signature"), n.alias("n_docs")], fault


def parse_counts(stage_lines: DataFrame, largest: int = MAX_INT) -> Parsed:
    """Saved counts as ``run_id, doc_id, keyword, n``.

    The key before the last tab splits at its last ``/`` into document and
    keyword; ``N`` after the tab, trimmed, must be an integer from 1 to
    ``largest``: archived runs counted in 32 bits.  Repeats of a
    ``(run_id, doc_id, keyword)`` keep the largest ``N``.
    """
    good, bad = _split(clean_lines(stage_lines, ["counts"]), *_counts_fields(F.col("text"), largest))
    return Parsed(good.groupBy("run_id", "doc_id", "keyword").agg(F.max("n").alias("n")), bad)


def parse_winners(stage_lines: DataFrame, check_count: bool = True, largest: int = MAX_INT) -> Parsed:
    """Saved winners as ``run_id, part_file, line_no, keyword, n``.

    The field before the first tab splits at its first ``-`` into keyword
    and ``N``.  With ``check_count`` ``N`` must be an integer from 1 to
    ``largest``; without it only the tab and the ``-`` are required and
    ``n`` may be null.
    """
    good, bad = _split(clean_lines(stage_lines, ["winners"]), *_winners_fields(F.col("text"), check_count, largest))
    return Parsed(good.select("run_id", "part_file", "line_no", "keyword", "n"), bad)


def parse_profiles(stage_lines: DataFrame, largest: int = MAX_INT) -> Parsed:
    """Saved profiles flattened to ``run_id, doc_id, keyword, n``.

    Items after the last tab are comma separated; empty items are ignored
    (a trailing ``,`` or ``,,`` is normal); every other item must be
    ``KEYWORD-N`` with a non-empty keyword and ``N`` from 1 to ``largest``,
    else the whole line is bad.  Repeats keep the largest ``N``.
    """
    good, bad = _split(clean_lines(stage_lines, ["profiles"]), *_profiles_fields(F.col("text"), largest))
    flat = good.select("run_id", "doc_id", F.inline("items"))
    return Parsed(flat.groupBy("run_id", "doc_id", "keyword").agg(F.max("n").alias("n")), bad)


def parse_histograms(stage_lines: DataFrame, largest: int = MAX_INT) -> Parsed:
    """Saved winner and signature histograms as ``run_id, stage, signature, n_docs``.

    ``LABEL<TAB>DOCS`` with ``DOCS`` from 0 to ``largest``; the label splits
    at commas, empty items dropped.  Repeats keep the largest count.
    """
    rows = clean_lines(stage_lines, ["winner_histogram", "signature_histogram"])
    good, bad = _split(rows, *_histograms_fields(F.col("text"), largest))
    return Parsed(good.groupBy("run_id", "stage", "signature").agg(F.max("n_docs").alias("n_docs")), bad)


def checked_lines(stage_lines: DataFrame) -> DataFrame:
    """Distinct, non-empty saved lines of all stages with ``reason``: why a line is bad, null if good."""
    text, stage = F.col("text"), F.col("stage")
    reason = (
        F.when(stage == "counts", _counts_fields(text)[1])
        .when(stage == "winners", _winners_fields(text)[1])
        .when(stage == "profiles", _profiles_fields(text)[1])
        .otherwise(_histograms_fields(text)[1])
    )
    rows = clean_lines(stage_lines, list(STAGE_KINDS))
    return rows.select("run_id", "stage", "part_file", "line_no", "line", reason.alias("reason"))


# ---------------------------------------------------------------- writing


def counts_lines(counts: DataFrame, doc: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep..., doc, keyword, line``: ``PATH/KEYWORD<TAB>N``."""
    line = F.concat(F.col(doc), F.lit("/"), F.col("keyword"), F.lit("\t"), F.col("n").cast("string"))
    return counts.select(*keep, doc, "keyword", line.alias("line"))


def winner_lines(dominant: DataFrame, doc: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep..., doc, line``: ``KEYWORD-N<TAB>KEYWORD-N``."""
    item = F.concat(F.col("keyword"), F.lit("-"), F.col("n").cast("string"))
    return dominant.select(*keep, doc, F.concat(item, F.lit("\t"), item).alias("line"))


def profile_lines(profiles: DataFrame, doc: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep..., doc, line``: ``PATH<TAB>KEYWORD-N,...,`` with one trailing comma."""
    items = F.transform("profile", lambda x: F.concat(x["keyword"], F.lit("-"), x["n"].cast("string"), F.lit(",")))
    line = F.concat(F.col(doc), F.lit("\t"), F.array_join(items, ""))
    return profiles.select(*keep, doc, line.alias("line"))


def histogram_lines(hist: DataFrame, stage: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep..., stage, label, line`` for a winner (``keyword``) or signature histogram."""
    if "signature" in hist.columns:
        label = F.concat(F.array_join("signature", ","), F.lit(","))
    else:
        label = F.col("keyword")
    return hist.select(
        *keep,
        F.lit(stage).alias("stage"),
        label.alias("label"),
        F.concat(label, F.lit("\t"), F.col("n_docs").cast("string")).alias("line"),
    )


def write_lines(lines: DataFrame, path: str, key: str | list[str], single_file: bool = False) -> None:
    """Save ``line`` as text, sorted by ``key`` within each file.

    Spark's default save mode refuses an existing location, as a report
    must not overwrite earlier output.  ``single_file`` gathers the stage
    into one file; meant for small stages such as histograms.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = lines.repartition(1) if single_file else lines
    out.sortWithinPartitions(*keys).select("line").write.mode("errorifexists").text(path)


def read_text_stage(spark: SparkSession, path: str, stage: str, run_id: int = 0) -> DataFrame:
    """Saved text back as stage rows (``run_id, stage, part_file, line_no, line``).

    ``line_no`` is a unique row id that grows with the position in the
    file; it identifies a line, which is all the parsers need.
    """
    return spark.read.text(path).select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(stage).alias("stage"),
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("part_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def write_stage(df: DataFrame, path: str, kind: str, single_file: bool = False) -> None:
    """Save typed rows as the text of one stage.

    ``counts`` takes ``doc_id, keyword, n``; ``winners`` ``doc_id, keyword,
    n``; ``profiles`` ``doc_id, profile``; ``winner_histogram`` ``keyword,
    n_docs`` and ``signature_histogram`` ``signature, n_docs``.  Lines are
    sorted by key within each file, and an existing location is refused.
    """
    if kind == "counts":
        write_lines(counts_lines(df), path, ["doc_id", "keyword"], single_file)
    elif kind == "winners":
        write_lines(winner_lines(df), path, "doc_id", single_file)
    elif kind == "profiles":
        write_lines(profile_lines(df), path, "doc_id", single_file)
    elif kind == "winner_histogram":
        write_lines(histogram_lines(df, kind), path, "label", single_file)
    elif kind == "signature_histogram":
        write_lines(histogram_lines(df, kind), path, "label", single_file)
    else:
        raise ValueError(f"unknown stage {kind!r}; expected one of {STAGE_KINDS}")


def read_stage(spark: SparkSession, path: str, kind: str) -> Parsed:
    """Load saved stage text as typed rows plus the quarantined bad lines.

    ``counts`` and ``profiles`` give ``run_id, doc_id, keyword, n``;
    ``winners`` ``run_id, part_file, line_no, keyword, n``; the histograms
    ``run_id, stage, signature, n_docs`` (``run_id`` is 0 for a single
    saved location).  Counts may have 64 bits, as ``write_stage`` saves them;
    only lines of archived runs are held to 32.
    """
    rows = read_text_stage(spark, path, kind)
    parsers = {
        "counts": parse_counts,
        "winners": parse_winners,
        "profiles": parse_profiles,
        "winner_histogram": parse_histograms,
        "signature_histogram": parse_histograms,
    }
    if kind not in parsers:
        raise ValueError(f"unknown stage {kind!r}; expected one of {STAGE_KINDS}")
    return parsers[kind](rows, largest=MAX_LONG)
