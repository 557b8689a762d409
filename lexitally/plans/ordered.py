"""All word counts as text in one key order over many files, each document within one file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.plans.corpus import letter_token_counts
from lexitally.session import refuse_existing, scratch_dir


def outermost(docs: DataFrame) -> DataFrame:
    """``doc_id, outer``: the shortest document whose path, as a folder, holds this one; mostly itself.

    The keys of ``/a`` lie among those of ``/a/b``, so both must stay together.
    """
    steps = F.split("doc_id", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    folders = docs.select("doc_id", F.explode(above).alias("folder"))
    return folders.join(docs.select(F.col("doc_id").alias("folder")), "folder").groupBy("doc_id").agg(F.min("folder").alias("outer"))


def write_ordered(counts: DataFrame, path: str, n_files: int | None = None) -> None:
    """Save ``doc_id, token, n`` as lines ``DOC/TOKEN<TAB>N`` under ``path``, which must not exist.

    ``lines`` holds the text files, packed with gzip, as each line repeats its document's path.  They follow one another in the order of the keys' UTF-8
    bytes, and are sorted within.  ``files`` lists each file's first and last key and its lines,
    so one document's counts are found by reading one file.
    """
    spark = counts.sparkSession
    refuse_existing(spark, path)
    # Counted once: dealing out by range looks at its input twice.
    counts.write.parquet(f"{path}/counted")
    counts = spark.read.schema(counts.schema).parquet(f"{path}/counted")
    group = F.concat("outer", F.lit("/"))
    keyed = counts.join(outermost(counts.select("doc_id").distinct()), "doc_id").select(
        group.alias("group"), F.concat("doc_id", F.lit("/"), "token").alias("key"), "n"
    )
    n = n_files or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = keyed.repartitionByRange(n, "group").sortWithinPartitions("key")
    ordered.select(F.concat("key", F.lit("\t"), F.col("n").cast("string"))).write.text(f"{path}/lines", compression="gzip")
    lines = read_lines(spark, path)
    files = lines.groupBy("file").agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"), F.count("*").alias("n_lines"))
    files.write.parquet(f"{path}/files")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, key, line`` of the saved text; the key stands before the last tab."""
    saved = spark.read.text(f"{path}/lines").select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))
    return saved.select("file", F.regexp_replace("line", "\t[0-9]+$", "").alias("key"), "line")


def read_ordered(spark: SparkSession, path: str) -> DataFrame:
    """``position, part, line`` of all saved lines: the place in the overall order and the file's number, from 0."""
    files = spark.read.parquet(f"{path}/files")
    before = Window.orderBy("first_key")  # one row per file
    numbered = files.select(
        "file", (F.row_number().over(before) - 1).alias("part"), (F.sum("n_lines").over(before) - F.col("n_lines")).alias("ahead")
    )
    within = Window.partitionBy("file").orderBy("key")
    placed = read_lines(spark, path).withColumn("place", F.row_number().over(within)).join(numbered, "file")
    return placed.select((F.col("ahead") + F.col("place")).alias("position"), F.col("part").cast("int").alias("part"), "line")


def document_lines(spark: SparkSession, path: str, doc_id: str) -> DataFrame:
    """``line``: the saved counts of one document, from the one file that can hold them."""
    first, last = f"{doc_id}/", f"{doc_id}0"  # "0" is the character after "/"
    files = spark.read.parquet(f"{path}/files").where((F.col("last_key") >= first) & (F.col("first_key") < last))
    names = [row.file for row in files.select("file").collect()]
    if not names:
        return spark.createDataFrame([], "line string")
    lines = spark.read.text([f"{path}/lines/{name}" for name in names]).withColumnRenamed("value", "line")
    return lines.where(F.col("line").startswith(first) & ~F.substring("line", len(first) + 1, 1 << 30).contains("/"))


def ordered_word_counts(spark: SparkSession, store_dir: str, output_location: str | None = None) -> DataFrame:
    """Save every word count of the corpus in key order, and return the saved lines with their places."""
    path = output_location or scratch_dir(spark, "ordered-counts")
    write_ordered(letter_token_counts(spark, store_dir), path)
    return read_ordered(spark, path)
