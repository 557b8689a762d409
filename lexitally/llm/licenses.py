"""Licence scan by digests of canonical texts."""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.license_texts import LICENSE_TEXTS

#: Spellings that count as the same word, as (other, canonical).
SPELLINGS = [
    ("licence", "license"),
    ("authoris", "authoriz"),
    ("organis", "organiz"),
    ("recognis", "recogniz"),
    ("favour", "favor"),
    ("whilst", "while"),
    ("per cent", "percent"),
    ("copyright holders and contributors", "copyright holders"),
]


def canonical(text: Column) -> Column:
    """Lower case, no copyright lines, one spelling, and words parted by one space within a line.

    Lines stay apart; leading and trailing blanks of a line go.
    """
    kept = F.regexp_replace(text, r"(?im)^[^\p{L}\p{N}\n(©]*(?:copyright\b|\(c\)|©)[^\n]*(?:[0-9]{4}|reserved)[^\n]*$", "")
    words = F.regexp_replace(F.lower(kept), r"[^\p{L}\p{N}\n]+", " ")
    trimmed = F.replace(F.replace(words, F.lit(" \n"), F.lit("\n")), F.lit("\n "), F.lit("\n"))
    return F.trim(reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS, trimmed))


def digest(unit: Column) -> Column:
    """Digest of a canonical unit, whose line breaks count as spaces."""
    return F.sha2(F.trim(F.regexp_replace(unit, r"\n+", " ")), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id, text`` of the bundled licences and notices."""
    rows = [(name, text) for name, texts in LICENSE_TEXTS.items() for text in texts]
    full = files("lexitally.llm").joinpath("full_licenses").iterdir()
    rows += [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in full if file.name.endswith(".txt")]
    return spark.createDataFrame(rows, "license_id string, text string")


def find_licenses(
    docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, scope, license_id, n`` where a whole unit equals a whole known text.

    A unit is the document (scope ``text``), several parts between blank lines that follow
    one another (``passage``), one such part (``paragraph``) or a line (``line``); where one
    lies within another, the larger one counts.  ``n`` counts the units.  Null and
    empty texts match nothing.  Repeated rows of a document add up.
    """
    blank = r"\n\n+"
    texts = licenses.where("text is not null").select("license_id", canonical(F.col("text")).alias("text"))
    parts = F.filter(F.split("text", blank), lambda p: F.trim(F.replace(p, F.lit("\n"), F.lit(""))) != "")
    whole = texts.select("license_id", digest(F.col("text")).alias("whole"), parts.alias("parts"))
    ones = whole.select("license_id", "whole", F.lit(0).alias("place"), F.lit(1).alias("size"), F.col("whole").alias("digest"))
    several = whole.where(F.size("parts") > 1).select("license_id", "whole", F.size("parts").alias("size"), F.posexplode("parts").alias("place", "part"))
    known = ones.unionByName(several.select("license_id", "whole", "place", "size", digest(F.col("part")).alias("digest"))).distinct()
    empty = F.sha2(F.lit(""), 256)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), canonical(F.col(text_col)).alias("text")).where("text != ''")

    paragraphs, none = F.split("text", blank), F.array().cast("array<string>")
    of_lines = F.filter(paragraphs, lambda p: p.contains("\n"))
    scopes = F.array(
        F.struct(F.lit("text").alias("scope"), F.array("text").alias("units")),
        F.struct(F.lit("paragraph").alias("scope"), F.when(F.size(paragraphs) > 1, paragraphs).otherwise(none).alias("units")),
        F.struct(F.lit("line").alias("scope"), F.flatten(F.transform(of_lines, lambda p: F.split(p, "\n"))).alias("units")),
    )
    units = rows.select("row", "doc_id", F.inline(scopes)).select("row", "doc_id", "scope", F.posexplode("units").alias("at", "unit"))
    hits = units.select("row", "doc_id", "scope", "at", digest(F.col("unit")).alias("digest")).join(known.where(F.col("digest") != empty), "digest")
    hits = hits.where("size = 1 or scope = 'paragraph'").withColumn("start", F.col("at") - F.col("place"))
    found = hits.groupBy("row", "doc_id", "scope", "license_id", "whole", "size", "start").agg(F.count("*").alias("n")).where("n = size")

    # Within a row, by start and the longest first; equal stretches do not hide each other.
    is_text, is_line = F.col("scope") == "text", F.col("scope") == "line"
    end = F.when(is_text, F.lit(2**31)).otherwise(F.col("start") + F.col("size"))
    rank = F.when(is_text, F.lit(-(2**31))).otherwise(F.col("start").cast("long") * 2**20 - F.col("size"))
    larger = Window.partitionBy("row", "in_lines").orderBy("rank").rangeBetween(Window.unboundedPreceding, -1)
    ranged = found.select("*", end.alias("end"), rank.alias("rank"), is_line.alias("in_lines"))
    kept = ranged.withColumn("reach", F.max("end").over(larger)).where("reach is null or reach < end")
    scope = F.when(F.col("size") > 1, "passage").otherwise(F.col("scope"))
    return kept.groupBy("doc_id", scope.alias("scope"), "license_id").agg(F.count("*").alias("n"))
