"""Periodic runs of words: stretches that repeat one block of words over and over.

The words of many texts make one suffix array.  Suffixes that share ``d`` words form an
LCP interval; where the interval holds both ``i`` and ``i + d``, the ``d`` words at ``i``
stand there twice, a square.  A run of period ``d`` has exactly one square that does not
go on to the right, so looking for those squares finds every run once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of texts that are worked on together; a longer text is worked on alone.
BATCH_WORDS = 200_000

RUN = "struct<start: long, length: long, period: long>"


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    ``words`` are numbers, the last one unlike all others.  Each round sorts only suffixes
    that are still tied, by the rank of what follows the part compared so far.
    """
    order = np.argsort(words, kind="stable").astype(np.int64)
    places = np.arange(len(words))

    def ranked(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        return np.maximum.accumulate(np.where(new, at, 0))

    rank = np.empty(len(words), np.int64)
    rank[order] = ranked(words[order], places)
    levels, width = [rank], 1
    while True:
        first = rank[order]
        same = first[1:] == first[:-1]
        tied = np.flatnonzero(np.concatenate([same, [False]]) | np.concatenate([[False], same]))
        if not len(tied):
            return levels
        suffixes = order[tied]
        keys = rank[suffixes] * (len(words) + 1) + rank[suffixes + width]
        by_key = np.argsort(keys, kind="stable")
        order[tied] = suffixes[by_key]
        rank = rank.copy()
        rank[order[tied]] = ranked(keys[by_key], tied)
        levels.append(rank)
        width *= 2


def shared_ahead(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` have in common."""
    shared = np.zeros(len(a), np.int64)
    for n in range(len(levels) - 1, -1, -1):
        # Equal stretches never hold the last word, so the next one is always there.
        shared += np.where(levels[n][a + shared] == levels[n][b + shared], 1 << n, 0)
    return shared


def shared_behind(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words before ``a`` and before ``b`` are the same, where ``a < b``."""
    shared = np.zeros(len(a), np.int64)
    for n in range(len(levels) - 1, -1, -1):
        before_a, before_b = a - shared - (1 << n), b - shared - (1 << n)
        equal = (before_a >= 0) & (levels[n][np.maximum(before_a, 0)] == levels[n][np.maximum(before_b, 0)])
        shared += np.where(equal, 1 << n, 0)
    return shared


def nearest_smaller(values: np.ndarray, active: np.ndarray, step: int) -> np.ndarray:
    """For each ``active`` place the next one before (``step`` -1) or behind it (1) with a smaller value.

    The values at both ends are smaller than all.  Places not yet settled jump to where the place
    they point at points, which doubles their reach.
    """
    pointer = np.arange(len(values)) + step
    left = active
    while len(left):
        left = left[values[pointer[left]] >= values[left]]
        pointer[left] = pointer[pointer[left]]
    return pointer


def branching_squares(words: np.ndarray, levels: list[np.ndarray], least_shared: int) -> tuple[np.ndarray, np.ndarray]:
    """``start, period`` of the squares that do not go on to the right.

    Only texts in which some ``least_shared`` words occur twice are looked at; a text's words
    differ from those of all others, so its suffixes stand side by side.
    """
    rank = levels[-1]
    order = np.empty_like(rank)
    order[rank] = np.arange(len(rank))
    shared = np.full(len(words) + 1, -1, np.int64)  # with the suffix before; both ends are smaller than all
    shared[1:-1] = shared_ahead(levels, order[:-1], order[1:])
    zero = np.flatnonzero(shared <= 0)
    stretch = np.searchsorted(zero, np.arange(len(shared)))
    deepest = np.maximum.reduceat(shared, np.concatenate([[0], zero[:-1] + 1]))
    active = np.flatnonzero((shared > 0) & (deepest[stretch] >= least_shared))
    if not len(active):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    # Suffixes low .. high - 1 share depth words; the active places within part them into children.
    low, high, depth = nearest_smaller(shared, active, -1)[active], nearest_smaller(shared, active, 1)[active], shared[active]
    by_interval = np.lexsort((active, high, low))
    cut, low, high, depth = active[by_interval], low[by_interval], high[by_interval], depth[by_interval]
    first = np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
    last = np.concatenate([first[1:], [True]])
    # A child begins at each cut, and one more at the start of the interval.
    begin = np.concatenate([low[first], cut])
    end = np.concatenate([cut[first], np.where(last, high, np.append(cut[1:], 0))])
    interval = np.concatenate([np.arange(first.sum()), np.cumsum(first) - 1])
    low, high, depth = low[first], high[first], depth[first]

    # All children but the largest: every square has an end in one of them.
    largest_last = np.lexsort((end - begin, interval))
    smaller = largest_last[np.concatenate([interval[largest_last][1:] == interval[largest_last][:-1], [False]])]
    sizes = end[smaller] - begin[smaller]
    places = np.repeat(begin[smaller] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    suffix, of = order[places], np.repeat(interval[smaller], sizes)
    found = []
    for sign in (1, -1):
        other = suffix + sign * depth[of]
        inside = (other >= 0) & (other < len(words))
        at = rank[np.where(inside, other, 0)]
        inside &= (at >= low[of]) & (at < high[of])
        start, period = np.minimum(suffix, other)[inside], depth[of][inside]
        ends = words[start + period] != words[start + 2 * period]
        found.append(np.stack([start[ends], period[ends]]))
    start, period = np.unique(np.concatenate(found, axis=1), axis=1)
    return start, period


def periodic_runs(words: np.ndarray, least_length: int, least_repeats: int) -> np.ndarray:
    """``start, length, period`` of all runs, by start and period.

    ``words`` are numbers, the last one unlike all others.  A run has at least ``least_length`` words and
    ``least_repeats`` (two or more) of its smallest period, and no neighbouring word continues it.
    """
    if len(words) < 2:
        return np.zeros((0, 3), np.int64)
    levels = suffix_ranks(words)
    # Shifted by its period p, a run still meets itself in all words but p.
    least_shared = min(max(least_length - p, (least_repeats - 1) * p) for p in range(1, least_length + 1))
    start, period = branching_squares(words, levels, least_shared)
    runs = []
    end = start + 2 * period
    order = np.lexsort((period, end))
    start, period, end = start[order], period[order], end[order]
    while len(start):
        # Of the squares that end at one place the shortest is that of a smallest period.  Rotated to the
        # left as far as it goes, it spans the run; multiples of the period within that are the same run.
        first = np.concatenate([[True], end[1:] != end[:-1]])
        begin = start[first] - shared_behind(levels, start[first], start[first] + period[first])
        runs.append(np.stack([begin, end[first] - begin, period[first]], axis=1))
        group = np.cumsum(first) - 1
        base, length = period[first][group], (end[first] - begin)[group]
        rest = ~first & ~((period % base == 0) & (2 * period <= length))
        start, period, end = start[rest], period[rest], end[rest]
    found = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
    long = (found[:, 1] >= least_length) & (found[:, 1] >= least_repeats * found[:, 2])
    found = found[long]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that repeat the first period of a run."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _analyse(texts: list[str | None], least_length: int, least_repeats: int) -> list[tuple[list, str]]:
    """Runs and collapsed text of each text, all from one suffix array."""
    split = [(text or "").encode().split() for text in texts]  # at ASCII white space
    numbers, starts, at = [], [0], 0
    for words in split:
        # Each text has numbers of its own; the last one stands behind its last word.
        known = {word: at + n for n, word in enumerate(dict.fromkeys(words))}
        numbers += map(known.__getitem__, words)
        at += len(known)
        numbers.append(at)
        at += 1
        starts.append(len(numbers))
    found = periodic_runs(np.array(numbers, np.int64), least_length, least_repeats)
    borders = np.searchsorted(found[:, 0], starts)
    out = []
    for words, start, low, high in zip(split, starts, borders, borders[1:], strict=False):
        runs = found[low:high] - [start, 0, 0]
        out.append((runs.tolist(), b" ".join(collapsed(words, runs) if len(runs) else words).decode()))
    return out


def find_runs(text: Column, least_length: int = 6, least_repeats: int = 4) -> Column:
    """``struct<runs, collapsed>`` of whole texts, cut into words at ASCII white space.

    ``runs`` lists ``start, length, period`` in words, by start and period: stretches that no
    neighbouring word continues, of at least ``least_length`` words and ``least_repeats`` periods.
    ``collapsed`` is the text with one space between words and each run cut down to its first
    period.  A null or empty text has no runs and collapses to an empty one.
    """

    @F.pandas_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def analyse(texts: pd.Series) -> pd.DataFrame:
        rows, batch, size = [], [], 0
        for text in texts:
            length = len(text or "") // 4
            if batch and size + length > BATCH_WORDS:
                rows += _analyse(batch, least_length, least_repeats)
                batch, size = [], 0
            batch.append(text)
            size += length
        if batch:
            rows += _analyse(batch, least_length, least_repeats)
        names = ("start", "length", "period")
        return pd.DataFrame(
            {"runs": [[dict(zip(names, run, strict=True)) for run in runs] for runs, _ in rows], "collapsed": [text for _, text in rows]}
        )

    return analyse(text)
