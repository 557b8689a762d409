"""Hard negatives for contrastive training: near vectors of another label, by exact integer products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.common import stored
from lexitally.llm.vector_search import quantized

#: Vectors of a block of anchors and of a block of candidates, and those multiplied at a time.
ANCHOR_BLOCK, CANDIDATE_BLOCK, TILE = 16_384, 4_096, 1_024
#: Side of a matrix from which Strassen's halves no longer pay.
SMALLEST = 32


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's seven half-sized products.

    Odd sides are padded with zeros.  Sums may pass 64 bits on the way: they wrap around
    alike on both sides of an addition, so every product that fits is exact.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= SMALLEST:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, m, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :m], a[:r, m:], a[r:, :m], a[r:, m:]
    b11, b12, b21, b22 = b[:m, :c], b[:m, c:], b[m:, :c], b[m:, c:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    product = np.empty((2 * r, 2 * c), np.int64)
    product[:r, :c], product[:r, c:] = p1 + p4 - p5 + p7, p3 + p5
    product[r:, :c], product[r:, c:] = p2 + p4, p1 - p2 + p3 + p6
    return product[:rows, :columns]


class Heaps:
    """The ``k`` best ``(score, candidate)`` of every anchor; equal scores go to the earlier candidate.

    Heaps of different candidates merge: the best of a union are among the best of its parts.
    """

    def __init__(self, anchors: int, k: int):
        self.k = k
        self.scores = np.zeros((anchors, 0), np.int64)
        self.places = np.zeros((anchors, 0), np.int64)
        self.filled = np.zeros((anchors, 0), bool)

    def merge(self, scores: np.ndarray, places: np.ndarray, allowed: np.ndarray) -> None:
        """Take in later candidates; only the ``allowed`` ones count."""
        scores = np.concatenate([self.scores, scores], axis=1)
        places = np.concatenate([self.places, np.broadcast_to(places, allowed.shape)], axis=1)
        allowed = np.concatenate([self.filled, allowed], axis=1)
        if scores.shape[1] > self.k:
            # The k-th best score by selection; of those equal to it, the first ones fill the heap.
            ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
            least = np.partition(ranked, -self.k, axis=1)[:, -self.k, None]
            above, equal = allowed & (scores > least), allowed & (scores == least)
            room = self.k - above.sum(axis=1, keepdims=True)
            kept = above | (equal & (np.cumsum(equal, axis=1) <= room))
            # Kept ones come first, in their order.
            order = np.argsort(~kept, axis=1, kind="stable")[:, : self.k]
            scores, places, allowed = (np.take_along_axis(x, order, axis=1) for x in (scores, places, kept))
        self.scores, self.places, self.filled = scores, places, allowed

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``anchor, score, candidate`` of all entries."""
        anchors, columns = np.nonzero(self.filled)
        return anchors, self.scores[anchors, columns], self.places[anchors, columns]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(flat), -1 if len(flat.flatten()) else 0)


def _tiles(anchors: pa.Table, candidates: pa.Table):
    """``rows, columns, scores`` of all anchors and candidates, tile by tile."""
    a, c = _matrix(anchors["v"]), _matrix(candidates["v"])
    for low in range(0, len(a), TILE):
        for left in range(0, len(c), TILE):
            rows, columns = slice(low, low + TILE), slice(left, left + TILE)
            yield rows, columns, strassen(a[rows], c[columns].T)


def _positives(k: int):
    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        """Each anchor's best rows of its own label within one block."""
        candidates = candidates.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        a_row, c_row = anchors["row"].to_numpy(), candidates["row"].to_numpy()
        a_label, c_label = anchors["label"].to_numpy(), candidates["label"].to_numpy()
        heaps: dict[int, Heaps] = {}
        for rows, columns, scores in _tiles(anchors, candidates):
            allowed = (a_label[rows, None] == c_label[columns]) & (a_row[rows, None] != c_row[columns])
            heap = heaps.setdefault(rows.start, Heaps(len(scores), k))
            heap.merge(scores, np.arange(columns.start, columns.start + scores.shape[1]), allowed)
        found = [(rows + start, score, place) for start, h in heaps.items() for rows, score, place in (h.entries(),)]
        at, score, place = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
        ids = candidates["vec_id"].to_numpy()
        return pa.table({"anchor": a_row[at], "positive": c_row[place], "positive_id": ids[place], "positive_score": score})

    return search


def _negatives(k: int, low: int, high: int):
    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        """For each anchor and positive, the best rows of other labels within its window of scores."""
        candidates = candidates.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        a_label, c_label = anchors["label"].to_numpy(), candidates["label"].to_numpy()
        positives = anchors["positives"].to_pylist()
        most = max(map(len, positives), default=0)
        scores_of = np.array([[p["positive_score"] for p in ps] + [-1] * (most - len(ps)) for ps in positives], np.int64).reshape(-1, most)
        # Whole numbers s with low * p <= 100 * s <= high * p; a negative p leaves none.
        least, largest = -(-low * scores_of // 100), high * scores_of // 100
        heaps: dict[tuple[int, int], Heaps] = {}
        for rows, columns, scores in _tiles(anchors, candidates):
            other = a_label[rows, None] != c_label[columns]
            for n in range(most):
                allowed = other & (scores >= least[rows, n, None]) & (scores <= largest[rows, n, None]) & (scores_of[rows, n, None] >= 0)
                heap = heaps.setdefault((rows.start, n), Heaps(len(scores), k))
                heap.merge(scores, np.arange(columns.start, columns.start + scores.shape[1]), allowed)
        ids, a_row, out = candidates["vec_id"].to_numpy(), anchors["row"].to_numpy(), []
        for (start, n), heap in heaps.items():
            at, score, place = heap.entries()
            out += [(a_row[start + i], positives[start + i][n]["positive"], ids[p], s) for i, s, p in zip(at, score, place, strict=True)]
        columns = zip(*out, strict=True) if out else [()] * 4
        names = ("anchor", "positive", "negative_id", "negative_score")
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names, columns, strict=True)})

    return search


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(scale * x)`` and a score is an integer inner product; higher ones
    come first, ties by smaller id.  An anchor (``is_anchor``, over ``vec_id``) is paired with its
    first ``positives`` other rows of the same label, and each pair with the first ``negatives``
    rows of another label whose score is from ``window[0]`` to ``window[1]`` percent of the
    positive's.  Rows take no part if id, label or vector is null or a component is null or
    not finite.  Vectors are compared with those of their own length.  Repeated rows count each.

    Blocks of anchors meet blocks of candidates, twice: for the positives, whose scores set
    the windows, and for the negatives.  Labels do not decide where a row goes, so a common label is
    no heavier than a rare one, and every block passes on only its heaps.  Candidates are copied
    once for every ``ANCHOR_BLOCK`` anchors.
    """
    v = quantized(F.col(vector_col), scale)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), v.alias("v"))
    usable = rows.where("v is not null and vec_id is not null and label is not null")
    # Row numbers are written once: all passes must agree on them.
    table = stored(usable.select(F.monotonically_increasing_id().alias("row"), "*", F.size("v").alias("size")), "vectors")
    anchors = table.where(is_anchor)
    n_anchors, n_rows = anchors.count(), table.count()
    a_blocks, c_blocks = -(-n_anchors // ANCHOR_BLOCK) or 1, -(-n_rows // CANDIDATE_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ("a", "c", "size")
    renewed = table.toDF(*table.columns)  # else both sides would have the same columns
    candidates = renewed.select("*", block(c_blocks).alias("c"), every(a_blocks).alias("a")).groupBy(*keys)

    def meet(some: DataFrame, search, schema: str) -> DataFrame:
        asked = some.select("*", block(a_blocks).alias("a"), every(c_blocks).alias("c")).groupBy(*keys)
        return asked.cogroup(candidates).applyInArrow(search, schema)

    def first(found: DataFrame, group: tuple[str, ...], score: str, ids: str, k: int) -> DataFrame:
        """The heaps of all blocks merged: at most ``k`` rows of a group leave a task before the shuffle."""
        best = Window.partitionBy(*group).orderBy(F.desc(score), ids)
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    near = meet(anchors, _positives(positives), "anchor long, positive long, positive_id long, positive_score long")
    pairs = stored(first(near, ("anchor",), "positive_score", "positive_id", positives).drop("rank"), "positives")
    listed = pairs.groupBy(F.col("anchor").alias("row")).agg(F.collect_list(F.struct("positive", "positive_score")).alias("positives"))
    hard = meet(anchors.join(listed, "row"), _negatives(negatives, *window), "anchor long, positive long, negative_id long, negative_score long")
    ranked = first(hard, ("anchor", "positive"), "negative_score", "negative_id", negatives)
    names = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return ranked.join(pairs, ["anchor", "positive"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
