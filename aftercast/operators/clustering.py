"""k-means with deterministic initialisation, so reruns produce the same clusters regardless of partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    floor,
    greatest,
    lit,
    struct,
)

from aftercast.functions.columns import alias_columns
from aftercast.operators.rows import with_rank
from aftercast.sources.scratch import materialise

Centroids = list[tuple[float, ...]]


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    def build_candidate(cluster_id: int, centroid: Sequence[float]) -> Column:
        squared_distance = sum(
            (col(name) - value) ** 2 for name, value in zip(features, centroid)
        )
        return struct(
            *alias_columns(
                squared_distance=squared_distance, cluster_id=lit(cluster_id)
            )
        )

    return array_min(
        array(
            *[
                build_candidate(cluster_id, centroid)
                for cluster_id, centroid in enumerate(centroids)
            ]
        )
    )


def _compute_centroids(
    points: DataFrame, features: Sequence[str], assignment: Column, num_clusters: int
) -> Centroids:
    """Compute each cluster's mean, reseeding empty clusters at the point farthest from its nearest centroid."""
    means = (
        points.groupBy(assignment.alias("cluster_id"))
        .agg(*map(avg, features))
        .collect()
    )
    centroids = [tuple(row[1:]) for row in sorted(means)]
    while len(centroids) < num_clusters:
        squared_distance = _nearest_centroid(features, centroids)["squared_distance"]
        max_squared_distance, *farthest_point = points.agg(
            F.max(struct(squared_distance, *features))
        ).first()[0]
        if max_squared_distance == 0:
            break
        centroids.append(tuple(farthest_point))
    return centroids


def k_means(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    num_clusters: int,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add ``cluster_id`` using Lloyd's algorithm, iterating until no centroid moves by more than ``tolerance``.

    The initial clusters are equal-sized buckets of the points sorted by the first feature, then ``key``.
    No iteration increases the clustering cost. Only centroids are collected to the driver.
    """
    ranked = materialise(with_rank(points, features[0], key))
    num_points = ranked.count()
    if num_points == 0:
        return points.withColumn("cluster_id", lit(0))
    bucket_size, remainder = divmod(num_points, num_clusters)
    rank = col("rank")
    initial_assignment = greatest(
        floor(rank / (bucket_size + 1)), floor((rank - remainder) / max(bucket_size, 1))
    )
    centroids = _compute_centroids(ranked, features, initial_assignment, num_clusters)
    while True:
        assignment = _nearest_centroid(features, centroids)["cluster_id"]
        new_centroids = _compute_centroids(ranked, features, assignment, num_clusters)
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, new_centroids, centroids)) <= tolerance
        ):
            return ranked.select(*points.columns, assignment.alias("cluster_id"))
        centroids = new_centroids
