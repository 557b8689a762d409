"""Streaming de-duplication of lines that remembers ranges of line numbers instead of every line."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Line numbers of a file that stay together: a huge file is dealt out over many states.
LINES_PER_PART = 1 << 16
#: States that all files share.  Calling Python for a state costs far more than looking up a line.
STATES = 1024


def take_in(ranges: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the distinct ``numbers`` lie in no range, and the ranges (``first, last`` rows) with them."""
    at = np.searchsorted(ranges[:, 0], numbers, "right") - 1
    new = (at < 0) | (numbers > np.append(ranges[:, 1], 0)[at])
    every = np.concatenate([ranges, np.stack([numbers[new]] * 2, axis=1)])
    every = every[np.argsort(every[:, 0])]
    starts = np.concatenate([[True], every[1:, 0] > every[:-1, 1] + 1])[: len(every)]
    ends = np.append(starts[1:], True)[: len(every)]
    return new, np.stack([every[starts, 0], every[ends, 1]], axis=1)


def take_in_files(held: np.ndarray, files: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``take_in`` for distinct lines of many files at once; ``held`` has rows ``file_id, first, last``.

    The parts of files are laid end to end on one line of numbers, with a gap between them that no range bridges.
    """
    firsts, width = np.concatenate([held[:, 1], numbers]), LINES_PER_PART + 1
    keys = np.stack([np.concatenate([held[:, 0], files]), firsts // LINES_PER_PART], axis=1)
    parts, at = np.unique(keys, axis=0, return_inverse=True)
    places = at.reshape(-1) * width + firsts % LINES_PER_PART
    starts = places[: len(held)]
    new, ranges = take_in(np.stack([starts, starts + held[:, 2] - held[:, 1]], axis=1), places[len(held) :])
    part = parts[ranges[:, 0] // width]
    first = part[:, 1] * LINES_PER_PART + ranges[:, 0] % width
    return new, np.stack([part[:, 0], first, first + ranges[:, 1] - ranges[:, 0]], axis=1)


def new_lines(lines: DataFrame) -> DataFrame:
    """The rows of a stream whose ``(file_id, line_no)`` comes for the first time, however late copies arrive.

    The states hold the ranges of line numbers seen so far, so they grow with files and
    gaps, not with lines.  Rows should carry counts rather than text: all of them pass through Python.
    """
    schema = lines.schema

    def first_ones(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = np.array(state.get[0] if state.exists else [], np.int64).reshape(-1, 3)
        for part in parts:
            once = part.drop_duplicates(["file_id", "line_no"])
            new, held = take_in_files(held, once["file_id"].to_numpy(np.int64), once["line_no"].to_numpy(np.int64))
            yield once[new][schema.names]
        state.update((held.ravel().tolist(),))

    part_of_file = F.floor(F.col("line_no") / LINES_PER_PART)
    shared = lines.withColumn("state", F.pmod(F.xxhash64("file_id", part_of_file), F.lit(STATES))).groupBy("state")
    return shared.applyInPandasWithState(first_ones, schema, "ranges array<bigint>", "append", GroupStateTimeout.NoTimeout)
