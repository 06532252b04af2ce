"""K-means clustering with guarantees that MLlib alone does not provide."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FeatureVector = tuple[float, ...]

_MAX_ITERATIONS = 100
_MAX_MISASSIGNED_FRACTION = 0.01


def assign_clusters(
    df: DataFrame, features: Sequence[Column], k: int, name: str, seed: int = 42
) -> DataFrame:
    """Add a cluster ID from 1 to `k`, in ascending order of the first feature's cluster mean.

    Features must be non-null and are standardized to mean 0 and variance 1. All `k` clusters are
    non-empty if there are `k` distinct points, and at least 99% of rows are assigned to their
    nearest centroid. `df` is read several times, so materialize it first if it is expensive.
    """
    scaled_features = _standardize(df, features)
    if scaled_features is None:
        return df.withColumn(name, F.lit(1).cast("bigint"))

    vectors = df.select(array_to_vector(F.array(*scaled_features)).alias("features"))
    model = KMeans(k=k, seed=seed, tol=0.01, maxIter=_MAX_ITERATIONS).fit(vectors)
    centers = [tuple(center.tolist()) for center in model.clusterCenters()]

    for _ in range(_MAX_ITERATIONS):
        cluster = _nearest_centroid(scaled_features, centers)
        centroids = _compute_centroids(df, scaled_features, cluster)
        if len(centroids) < k and (
            split_centers := _split_cluster(df, scaled_features, cluster, centroids)
        ):
            centers = split_centers
        elif (
            _compute_misassigned_fraction(df, scaled_features, cluster, centroids)
            > _MAX_MISASSIGNED_FRACTION
        ):
            centers = list(centroids.values())
        else:
            sorted_ids = F.lit(sorted(centroids, key=centroids.get)).cast(
                "array<bigint>"
            )
            return df.withColumn(name, F.array_position(sorted_ids, cluster))
    raise RuntimeError(f"The groups did not settle in {_MAX_ITERATIONS} passes.")


def _standardize(df: DataFrame, features: Sequence[Column]) -> list[Column] | None:
    """Return each feature's z-score (0 if constant), or None if no feature varies."""
    moment_exprs = [
        F.when(F.min(x) < F.max(x), F.array(F.avg(x), F.stddev_pop(x)))
        for x in features
    ]
    moments = df.agg(*moment_exprs).first()
    if not any(moments):
        return None
    return [(x - m[0]) / m[1] if m else F.lit(0.0) for x, m in zip(features, moments)]


def _squared_distances(
    features: Sequence[Column], centers: Sequence[FeatureVector]
) -> Column:
    return F.array(
        *(
            sum((x - c) * (x - c) for x, c in zip(features, center))
            for center in centers
        )
    )


def _nearest_centroid(
    features: Sequence[Column], centers: Sequence[FeatureVector]
) -> Column:
    """Return the 1-based index of the nearest cluster center."""
    distances = _squared_distances(features, centers)
    return F.array_position(distances, F.array_min(distances))


def _compute_centroids(
    df: DataFrame, features: Sequence[Column], cluster: Column
) -> dict[int, FeatureVector]:
    centroids = df.groupBy(cluster).agg(F.array(*map(F.avg, features))).collect()
    return {cluster_id: tuple(centroid) for cluster_id, centroid in sorted(centroids)}


def _compute_misassigned_fraction(
    df: DataFrame,
    features: Sequence[Column],
    cluster: Column,
    centroids: dict[int, FeatureVector],
) -> float:
    nearest_index = _nearest_centroid(features, list(centroids.values())).cast("int")
    nearest_cluster = F.element_at(F.lit(list(centroids)), nearest_index)
    return df.agg(F.avg((nearest_cluster != cluster).cast("int"))).first()[0]


def _split_cluster(
    df: DataFrame,
    features: Sequence[Column],
    cluster: Column,
    centroids: dict[int, FeatureVector],
) -> list[FeatureVector] | None:
    """Return the centroids with one replaced by two distinct points from its cluster.

    Returns None if no cluster has two distinct points.
    """
    point = F.array(*features)
    for cluster_id, low, high in sorted(
        df.groupBy(cluster).agg(F.min(point), F.max(point)).collect()
    ):
        if low != high:
            other_centroids = [
                centroid
                for other_id, centroid in centroids.items()
                if other_id != cluster_id
            ]
            return [*other_centroids, tuple(low), tuple(high)]
    return None
