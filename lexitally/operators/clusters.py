"""K-means over small dense vectors, run to an exact fixed point.

Spark ML's ``KMeans`` (k-means|| initialisation) gives the starting
centers; Lloyd steps then run as DataFrame jobs until the assignment no
longer changes: each point goes to its nearest center (ties to the lowest
cluster id) and each center is the mean of its members.  Only the ``k``
centers ever reach the driver.  The points are checkpointed once to the
shared folder, so each iteration re-reads them instead of recomputing
their lineage, and a lost executor costs one iteration, not the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Centers that move no further than this have settled.
TOLERANCE = 1e-9


def _nearest(vec: Column, centers: list[list[float]]) -> Column:
    """``(distance², cluster)`` of the nearest center; ties go to the lowest id."""
    dims = len(centers[0])
    cand = [
        F.struct(
            sum(((vec[i] - F.lit(float(c[i]))) ** 2 for i in range(dims)), F.lit(0.0)).alias("d"),
            F.lit(j).alias("cluster"),
        )
        for j, c in enumerate(centers)
    ]
    return F.array_min(F.array(*cand))


def kmeans_fixed_point(
    points: DataFrame, vec: str, k: int, seed: int = 7
) -> tuple[DataFrame, list[list[float]]]:
    """Assign every row of ``points`` to one of ``k`` clusters.

    Returns the rows with ``cluster`` and ``center`` columns, and the
    centers.  An empty cluster is re-seeded with the point farthest from
    its center, so all ``k`` clusters are non-empty whenever there are at
    least ``k`` distinct points.  Without any points there are no rows and no centers.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    from lexitally.session import shared_dir

    shared_dir(points.sparkSession)
    pts = points.checkpoint(eager=True)
    first = pts.select(vec).first()
    if first is None:
        none = F.lit(None)
        return pts.withColumn("cluster", none.cast("int")).withColumn("center", none.cast("array<double>")), []
    dims = len(first[0])
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="_v").fit(pts.select(array_to_vector(vec).alias("_v")))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        near = _nearest(F.col(vec), centers)
        assigned = pts.withColumn("_n", near)
        stats = (
            assigned.groupBy(F.col("_n.cluster").alias("cluster"))
            .agg(*[F.avg(F.col(vec)[i]).alias(f"m{i}") for i in range(dims)])
            .collect()
        )
        new = [list(c) for c in centers]
        for r in stats:
            new[r["cluster"]] = [float(r[f"m{i}"]) for i in range(dims)]
        empty = sorted(set(range(k)) - {r["cluster"] for r in stats})
        far = assigned.orderBy(F.desc("_n.d")).select(vec, "_n.d").first() if empty else None
        if far and far["d"] > 0:  # else fewer distinct points than clusters: some stay empty
            new[empty[0]] = [float(x) for x in far[0]]
        moved = max(abs(a - b) for old, now in zip(centers, new) for a, b in zip(old, now))
        centers = new
        if moved <= TOLERANCE:
            break
    near = _nearest(F.col(vec), centers)
    center_col = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centers])
    out = pts.withColumn("cluster", near["cluster"].cast("int")).withColumn(
        "center", F.element_at(center_col, F.col("cluster") + 1)
    )
    return out, centers
