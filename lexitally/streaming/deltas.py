"""Tables that grow by small deltas: what a batch writes is in proportion to the batch.

A table folder holds ``delta/<name>`` for every batch, and now and then ``base/<n>``: the rows
of many deltas folded together, with the names of those it stands for.  Reading folds the
last base and the deltas after it.  A batch that runs again writes its own delta again, so
nothing is counted twice, and no delta depends on the order in which others arrived.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Loose deltas from which the next batch folds them into a new base.
FOLD_FROM = 32


def added_up(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Rows with equal ``keys`` become one with the sum of their ``n``; none where it is 0."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum("n").alias("n")).where("n != 0")


def newest_version(rows: DataFrame) -> DataFrame:
    """The rows of each path's highest version, repeated ones once."""
    top = F.max("version").over(Window.partitionBy("path"))
    return rows.withColumn("top", top).where("version = top").drop("top").distinct()


@dataclass(frozen=True)
class DeltaTable:
    """Rows of ``schema`` under ``path``; ``fold`` makes the table of them, and may be applied again and again."""

    spark: SparkSession
    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]

    def _finished(self, folder: str, marker: str = "_SUCCESS") -> list[str]:
        """Names in ``folder`` whose writing was completed, ascending."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path
        root = path(f"{self.path}/{folder}")
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        return sorted(name for name in names if fs.exists(path(f"{self.path}/{folder}/{name}/{marker}")))

    def _parts(self) -> tuple[str | None, list[str]]:
        """The last base, and the deltas that it does not stand for."""
        bases = self._finished("base", "names/_SUCCESS")
        if not bases:
            return None, self._finished("delta")
        base = f"{self.path}/base/{bases[-1]}"
        held = {row.value for row in self.spark.read.text(f"{base}/names").collect()}  # one name per batch
        return base, [name for name in self._finished("delta") if name not in held]

    def _rows(self, base: str | None, names: list[str]) -> DataFrame:
        paths = ([f"{base}/rows"] if base else []) + [f"{self.path}/delta/{name}" for name in names]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, without: str | None = None) -> DataFrame:
        """The table as of now, or as it was before the batch ``without`` (one not yet in a base)."""
        base, names = self._parts()
        return self.fold(self._rows(base, [name for name in names if name != without]))

    def append(self, rows: DataFrame, name: str) -> None:
        """Write the rows of the batch ``name``; a second time, they replace those of the first."""
        self.fold_deltas(FOLD_FROM, name)
        rows.write.mode("overwrite").parquet(f"{self.path}/delta/{name}")

    def fold_deltas(self, least: int = 1, but: str | None = None) -> None:
        """Write a new base if there are ``least`` loose deltas, leaving out the batch that may run again."""
        base, names = self._parts()
        names = [name for name in names if name != but]
        if len(names) < least:
            return
        held = [row.value for row in self.spark.read.text(f"{base}/names").collect()] if base else []
        new = f"{self.path}/base/{len(held) + len(names):020d}"
        self.fold(self._rows(base, names)).write.mode("overwrite").parquet(f"{new}/rows")
        # Written last: without the names the base does not count.
        self.spark.createDataFrame([(n,) for n in held + names], "value string").coalesce(1).write.mode("overwrite").text(f"{new}/names")
