"""Sorted arrays of keys and values, written by Spark tasks and memory-mapped by workers.

A folder holds files of blocks.  A block is its number of rows, its keys in ascending order and its values,
all aligned to 8 bytes.  No key is in two blocks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a block at most.
BLOCK_ROWS = 1 << 20
#: Spark's text writer puts this behind every block; 8 bytes keep the next one aligned.
SEPARATOR = "\n" * 8


def _block(keys: np.ndarray, values: list[np.ndarray]) -> bytes:
    parts = [np.int64(len(keys)).tobytes(), keys.astype("<i8").tobytes(), *(v.tobytes() for v in values)]
    return b"".join(part + bytes(-len(part) % 8) for part in parts)


class Sums:
    """Values added up by key, as ascending keys and arrays of sums.

    Added rows wait until they are as many as the keys, so that all merges together take little more than one sort.
    """

    def __init__(self):
        self.waiting: list[list[np.ndarray]] = []
        self.rows = self.keys = 0

    def add(self, columns: list[np.ndarray]) -> None:
        self.waiting.append(columns)
        self.rows += len(columns[0])
        if self.rows > 2 * self.keys + BLOCK_ROWS:
            self.merged()

    def merged(self) -> list[np.ndarray]:
        key, *values = (np.concatenate(column) for column in zip(*self.waiting, strict=True))
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        self.waiting = [[key[first], *(np.add.reduceat(v[order], first) for v in values)]]
        self.rows = self.keys = len(first)
        return self.waiting[0]


def write_arrays(
    rows: DataFrame, n_shards: int, path: str, finish: Callable[[list[np.ndarray]], list[np.ndarray]]
) -> None:
    """Write ``shard, key, values...`` as blocks; the values of equal keys are added up.

    Shards, from 0 to ``n_shards - 1``, are ranges of keys.  One task merges a shard in memory, so there
    should be enough of them.  ``finish`` makes the stored values of a block from the sums.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[int, Sums] = {}
        for batch in batches:
            shard, *columns = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            for one in np.unique(shard).tolist():
                own = shard == one
                shards.setdefault(one, Sums()).add([column[own] for column in columns])
        while shards:
            key, *sums = shards.popitem()[1].merged()
            for low in range(0, len(key), BLOCK_ROWS):
                some = slice(low, low + BLOCK_ROWS)
                block = _block(key[some], finish([s[some] for s in sums]))
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    dealt = rows.repartitionById(n_shards, F.col("shard").cast("int"))
    # The text writer stores a string's bytes as they are, on any file system that Spark knows.
    blocks = dealt.mapInArrow(pack, "block binary").select(F.col("block").cast("string"))
    blocks.write.option("lineSep", SEPARATOR).text(path)


def share(spark: SparkSession, path: str) -> str:
    """The name under which workers open the written folder ``path``.

    A shared folder of the machines' own file system is mapped where it is; from any other store
    each executor fetches the files once.
    """
    if re.match("file:|/", path):
        return re.sub("^file:/*", "/", path)
    spark.sparkContext.addFile(path, recursive=True)
    return path.rstrip("/").rsplit("/", 1)[1]


class HashArrays:
    """A written folder, memory-mapped: only the pages that searches touch are read.

    ``kinds`` are the numpy types of the values.
    """

    def __init__(self, shared: str, kinds: list[str]):
        folder = Path(shared if os.path.isabs(shared) else SparkFiles.get(shared))
        self.kinds = [np.dtype(kind) for kind in kinds]
        blocks = []
        for file in folder.glob("part-*"):
            data, at = np.memmap(file, np.uint8, "r") if file.stat().st_size else b"", 0
            while at < len(data):
                n = int(data[at : at + 8].view("<i8")[0])
                at += 8
                columns = []
                for kind in (np.dtype("<i8"), *self.kinds):
                    columns.append(data[at : at + n * kind.itemsize].view(kind))
                    at += -(-n * kind.itemsize // 8) * 8
                blocks.append(columns)
                at += len(SEPARATOR)
        self.blocks = sorted(blocks, key=lambda columns: columns[0][0])
        self.firsts = np.array([columns[0][0] for columns in self.blocks], np.int64)
        #: Rows before each block, and of all.
        self.ahead = np.cumsum([0, *(len(columns[0]) for columns in self.blocks)])

    def __len__(self) -> int:
        return int(self.ahead[-1])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``block, row`` of each of the ascending ``keys``; the row is -1 where a key is missing."""
        block = np.searchsorted(self.firsts, keys, "right") - 1
        row = np.full(len(keys), -1, np.int64)
        borders = np.searchsorted(block, np.arange(len(self.blocks) + 1))
        for b in np.unique(block[block >= 0]):
            low, high = borders[b], borders[b + 1]
            own, wanted = self.blocks[b][0], keys[low:high]
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            row[low:high] = np.where(own[at] == wanted, at, -1)
        return block, row

    def values(self, block: np.ndarray, row: np.ndarray) -> list[np.ndarray]:
        """The values at ``find``'s places, 0 for missing keys."""
        out = [np.zeros(len(row), kind) for kind in self.kinds]
        borders = np.searchsorted(block, np.arange(len(self.blocks) + 1))
        for b in np.unique(block[row >= 0]):
            low, high = borders[b], borders[b + 1]
            there = np.flatnonzero(row[low:high] >= 0) + low
            for column, found in zip(self.blocks[b][1:], out, strict=True):
                found[there] = column[row[there]]
        return out
