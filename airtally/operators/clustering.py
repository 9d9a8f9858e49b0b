"""K-means clustering that runs to convergence and reseeds empty clusters where possible."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, lit, struct

_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 300

Centroids = list[list[float]]


def k_means(
    points: DataFrame, feature_cols: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Add a `cluster` ID to a materialized table, assigning each point to its nearest centroid.

    Produces `k` clusters, or one per distinct point if there are fewer than `k` of those.
    """
    if k < 2 or points.isEmpty():
        return points.withColumn("cluster", lit(0))
    vectors = points.select(array_to_vector(array(*feature_cols)).alias("features"))
    model = KMeans(k=k, seed=seed, tol=0.0, maxIter=100).fit(vectors)
    centroids = refine_centroids(
        points,
        feature_cols,
        k,
        [centroid.tolist() for centroid in model.clusterCenters()],
    )
    return _assign_clusters(points, feature_cols, centroids).drop("distance")


def refine_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int, centroids: Centroids
) -> Centroids:
    """Run Lloyd's algorithm until the centroids converge, reseeding any that are missing.

    MLlib may stop early or leave a cluster empty. A missing centroid is reseeded at the farthest
    point of a cluster that can still be split.
    """
    point = array(*feature_cols)
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = _assign_clusters(points, feature_cols, centroids).groupBy(
            "cluster"
        )
        cluster_stats = cluster_stats.agg(
            array(*map(avg, feature_cols)).alias("mean"),
            (F.min(point) != F.max(point)).alias("divisible"),
            F.max(struct("distance", point.alias("point"))).alias("outermost"),
        )
        clusters = sorted(cluster_stats.collect())  # At most k rows.
        means = [cluster.mean for cluster in clusters]
        reseed_candidates = [
            cluster.outermost for cluster in clusters if cluster.divisible
        ]
        if len(means) < k and reseed_candidates:
            centroids = [*means, max(reseed_candidates).point]
        elif all(
            _is_close(cluster.mean, centroids[cluster.cluster]) for cluster in clusters
        ):
            return centroids
        else:
            centroids = means
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} passes")


def _is_close(a: Sequence[float], b: Sequence[float]) -> bool:
    return math.dist(a, b) <= _CONVERGENCE_TOLERANCE * max(1.0, math.hypot(*a))


def _assign_clusters(
    points: DataFrame, feature_cols: Sequence[str], centroids: Centroids
) -> DataFrame:
    candidates = (
        struct(
            sum(
                (col(name) - coord) ** 2 for name, coord in zip(feature_cols, centroid)
            ).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids)
    )
    assigned = points.withColumn("nearest", array_min(array(*candidates)))
    return assigned.select(*points.columns, "nearest.*")
