"""Cluster airports by seasonal traffic profile using k-means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    transform,
    zip_with,
)

from skylattice.operators.traffic.counting import movements
from skylattice.plans.lineage import checkpoint

# Maps the ID of each non-empty cluster to its mean profile.
Centroids = dict[int, list[float]]

_CLUSTER_IDS = frozenset(range(4))

# Floating-point tolerance for the squared distance between identical profiles and their mean.
_SQUARED_DISTANCE_EPSILON = 1e-24


def cluster_by_seasonality(
    flights: DataFrame, min_movements: int = 100, *, tolerance: float = 0.005
) -> DataFrame:
    """Cluster airports into four groups by their monthly traffic shares.

    Returns ``airport, movements, cluster, squared_distance``.

    Clusters are initialized from each airport's busiest calendar quarter, which MLlib's k-means
    does not support. Lloyd's algorithm never increases the inertia (total squared distance), so the
    result is reproducible and no worse than the initial assignment. Iteration stops when the
    relative improvement falls below ``tolerance``. Only the four centroids are collected to the
    driver.
    """
    clustered = profiles = checkpoint(_build_seasonal_profiles(flights, min_movements))
    centroids, inertia = _compute_centroids(clustered)
    improving = True
    while centroids:
        reseeded = _reseed_empty_cluster(clustered, centroids)
        if not reseeded and not improving:
            break
        clustered = profiles.withColumn(
            "cluster", _nearest_centroid(centroids | reseeded)
        )
        previous_inertia = inertia
        centroids, inertia = _compute_centroids(clustered)
        improving = inertia < previous_inertia * (1 - tolerance)
    distance = _distance_to_assigned_centroid(centroids).alias("squared_distance")
    return clustered.select("airport", "movements", "cluster", distance)


def _build_seasonal_profiles(flights: DataFrame, min_movements: int) -> DataFrame:
    """Compute each airport's monthly shares (``profile``) and busiest quarter (``cluster``)."""
    monthly_counts = ", ".join(f"count_if(month = {month})" for month in range(1, 13))
    quarterly_counts = (
        "transform(sequence(0, 9, 3), m -> months[m] + months[m + 1] + months[m + 2])"
    )
    return (
        movements(flights.filter("month BETWEEN 1 AND 12"))
        .filter("airport IS NOT NULL")
        .groupBy("airport")
        .agg(count("*").alias("movements"), expr(f"array({monthly_counts}) AS months"))
        .filter(col("movements") >= min_movements)
        .withColumn("quarters", expr(quarterly_counts))
        .selectExpr(
            "airport",
            "movements",
            "transform(months, count -> count / movements) AS profile",
            "int(array_position(quarters, array_max(quarters)) - 1) AS cluster",
        )
    )


def _compute_centroids(clustered: DataFrame) -> tuple[Centroids, float]:
    """Return the centroids and the inertia (total squared distance to them)."""
    moments = (
        clustered.selectExpr("cluster", "posexplode(profile) AS (month, share)")
        .groupBy("cluster", "month")
        .agg(avg("share").alias("mean"), expr("count(*) * var_pop(share) AS spread"))
        .collect()
    )
    centroids: Centroids = {}
    for row in sorted(moments):
        centroids.setdefault(row.cluster, []).append(row.mean)
    return centroids, sum(row.spread for row in moments)


def _squared_distances(centroids: Centroids) -> Column:
    """Return the squared distance from ``profile`` to each centroid, null for empty clusters."""

    def centroid_sql(cluster_id: int) -> str:
        shares = centroids.get(cluster_id)
        return (
            "NULL"
            if shares is None
            else f"array({', '.join(f'{x:.17e}' for x in shares)})"
        )

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(
            "profile", centroid, lambda share, mean: (share - mean) ** 2
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    centroid_array = expr(
        f"array({', '.join(map(centroid_sql, sorted(_CLUSTER_IDS)))})"
    )
    return transform(centroid_array.cast("array<array<double>>"), squared_distance)


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int") - 1


def _distance_to_assigned_centroid(centroids: Centroids) -> Column:
    return get(_squared_distances(centroids), "cluster")


def _reseed_empty_cluster(clustered: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed one empty cluster with the profile farthest from its assigned centroid.

    Returns an empty dict if no cluster is empty or every profile matches its centroid.
    """
    empty_clusters = _CLUSTER_IDS - centroids.keys()
    if not empty_clusters:
        return {}
    distance = _distance_to_assigned_centroid(centroids)
    farthest = (
        clustered.filter(distance > _SQUARED_DISTANCE_EPSILON)
        .orderBy(distance.desc(), "airport")
        .first()
    )
    return {} if farthest is None else {min(empty_clusters): farthest.profile}
