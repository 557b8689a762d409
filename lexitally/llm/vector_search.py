"""Exact search for the highest inner products by bounds from segment statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.common import stored

#: Vectors of one group: each group compares a block of queries with a block of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 4_096, 8_192
#: Numbers of segments, coarse to fine.
RESOLUTIONS = (2, 8, 32)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that distances between rows are lower bounds.

    For segments of length L, |q - c|^2 >= sum L ((mean difference)^2 + (deviation
    difference)^2), by the triangle inequality within each segment.
    """
    parts = []
    for block in np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1):
        scale = np.sqrt(block.shape[1])
        parts += [block.mean(axis=1) * scale, block.std(axis=1) * scale]
    return np.stack(parts, axis=1)


def search_block(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> list:
    """Each query's k best ``(row of the query, score, row of the candidate)`` within one block.

    The inner product is (|q|^2 + |c|^2 - |q - c|^2) / 2, so a lower bound on the
    distance bounds the score from above.  The k nearest by the coarse bound are
    scored first; each finer level then drops the candidates that cannot reach
    the k-th score, and the exact integer scores of the survivors decide.
    """
    found = []
    q_float, c_float = queries.astype(np.float64), candidates.astype(np.float64)
    q_norm, c_norm = (q_float**2).sum(axis=1), (c_float**2).sum(axis=1)
    levels = [(segment_statistics(q_float, s), segment_statistics(c_float, s)) for s in RESOLUTIONS]
    level_norms = [(c**2).sum(axis=1) for _, c in levels]
    for i, query in enumerate(queries):

        def bound(level: int, rows: np.ndarray | slice, i: int = i) -> np.ndarray:
            q, c = levels[level][0][i], levels[level][1][rows]
            distance = q @ q + level_norms[level][rows] - 2 * (c @ q)
            # Slightly up, so that rounding never drops an equal score.
            return (q_norm[i] + c_norm[rows] - distance) / 2 + 1e-9 * (q_norm[i] + c_norm[rows]) + 1e-6

        coarse = bound(0, slice(None))
        coarse[own == i] = -np.inf
        alive = np.flatnonzero(coarse > -np.inf)
        if len(alive) > k:
            nearest = alive[np.argpartition(-coarse[alive], k - 1)[:k]]
            least = (candidates[nearest] @ query).min()
            alive = alive[coarse[alive] >= least]
            for level in range(1, len(levels)):
                alive = alive[bound(level, alive) >= least]
        scores = candidates[alive] @ query
        best = np.lexsort((ids[alive], -scores))[:k]
        found += [(i, int(scores[j]), int(alive[j])) for j in best]
    return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    flat = flat if isinstance(flat, pa.Array) else pa.concat_arrays(flat.chunks)
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def quantized(embedding: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    x = embedding.cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), F.transform(x, lambda v: F.floor(v * scale)))


def top_k_products(
    vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k highest integer inner products.

    ``is_query`` picks the query rows by ``vec_id``; every other row is a candidate, also a
    repeated row of the same id.  Equal scores go to the smaller id.  Vectors that
    are empty, null, or hold null or non-finite components take no part, and
    vectors of different lengths are not compared.  Scores are 64-bit integers.

    Queries and candidates meet block by block, so a group's memory is bounded
    and each group passes on k rows for a query.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), quantized(F.col(vector_col)).alias("v"))
    usable = rows.where("v is not null and size(v) > 0 and vec_id is not null")
    # Row numbers are written once: both sides must agree on them.
    table = stored(usable.select(F.monotonically_increasing_id().alias("row"), "*", F.size("v").alias("size")), "vectors")
    queries = table.where(is_query)
    n_queries, n_rows = queries.count(), table.count()
    query_blocks, row_blocks = -(-n_queries // QUERY_BLOCK) or 1, -(-n_rows // CANDIDATE_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.select("*", block(query_blocks).alias("q"), every(row_blocks).alias("c"))
    right = table.select("*", block(row_blocks).alias("c"), every(query_blocks).alias("q"))

    def search(asked: pa.Table, among: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(asked) and len(among):
            q_rows, c_rows = asked["row"].to_numpy(), among["row"].to_numpy()
            place = {row: i for i, row in enumerate(q_rows.tolist())}
            own = np.array([place.get(row, -1) for row in c_rows.tolist()])
            q_ids, c_ids = asked["vec_id"].to_pylist(), among["vec_id"].to_numpy()
            hits = search_block(_matrix(asked["v"]), _matrix(among["v"]), own, c_ids, k)
            out = [(int(q_rows[i]), q_ids[i], int(c_ids[j]), int(c_rows[j]), score) for i, score, j in hits]
        names = ("query_row", "query_id", "vec_id", "row", "score")
        columns = zip(*out, strict=True) if out else [()] * 5
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)})

    keys = ("q", "c", "size")
    near = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(search, "query_row long, query_id long, vec_id long, row long, score long")
    )
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
