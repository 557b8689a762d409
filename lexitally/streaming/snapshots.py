"""Versioned Parquet tables: the durable sink of the incremental jobs.

A table is a folder of snapshots ``v=<version>/``, each a complete Parquet
copy of the table after one batch.  Writing snapshot ``v`` reads the
latest committed snapshot *before* ``v``, so re-running a batch (after a
failure, or a stream restarting from its checkpoint with the same batch
id) rewrites the same snapshot with the same content: the merge is
idempotent and a stream using it is exactly-once.  A snapshot counts as
committed once Spark's job commit has written its ``_SUCCESS`` marker.

Every batch rewrites the whole table, so they suit tables of a few rows; larger ones are
kept as deltas (``lexitally.streaming.deltas``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions of ``table`` whose snapshot finished writing, ascending."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_snapshot(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The latest committed snapshot (older than ``before`` if given), or an empty table."""
    versions = [v for v in committed_versions(spark, table) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/v={versions[-1]:020d}")


def write_snapshot(df: DataFrame, table: str, version: int) -> None:
    """Write ``df`` as snapshot ``version`` (replacing an unfinished or repeated attempt)."""
    df.write.mode("overwrite").parquet(f"{table}/v={version:020d}")

