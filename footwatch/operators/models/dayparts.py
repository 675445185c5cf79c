"""K-means clustering of places by their hourly visit distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    lit,
    sqrt,
    struct,
    when,
)

from footwatch.functions.dates import build_hourly_array
from footwatch.functions.measures import row_count
from footwatch.operators.visits.true_visits import VISIT_KEY
from footwatch.sources.folders import materialize

# Initial clusters group places by peak hour: 0-4, 5-9, 10-14, 15-19 or 20-23.
_CLUSTER_IDS = range(5)
_DAYPART_HOURS = 5

Centroids = dict[int, list[float]]


def cluster_places_by_daypart(
    sightings_df: DataFrame, min_visits: int = 20, max_reassigned_share: float = 0.01
) -> DataFrame:
    """Return the ``cluster`` and centroid ``distance`` of places with at least ``min_visits``.

    Runs k-means on each place's 24 hourly visit shares until at most ``max_reassigned_share`` of
    the places would change cluster. Clusters are initialized from fixed dayparts, which MLlib's
    estimator does not support. This makes the result independent of partitioning, keeps cluster
    IDs in time-of-day order, and guarantees a fit at least as good as grouping by peak hour.
    """
    places_df = materialize(
        _build_hourly_profiles(sightings_df).filter(col("visits") >= min_visits)
    )
    peak_hour = array_position("profile", array_max("profile")) - 1
    cluster = floor(peak_hour / _DAYPART_HOURS).cast("int")
    centroids, _ = _update_centroids(places_df, cluster, cluster)

    candidate_centroids = _seed_empty_clusters(places_df, centroids)
    while candidate_centroids:
        nearest_cluster = _nearest_centroid(candidate_centroids)["cluster"]
        new_centroids, reassigned_share = _update_centroids(
            places_df, nearest_cluster, cluster
        )
        if (
            reassigned_share <= max_reassigned_share
            and candidate_centroids == centroids
        ):
            break
        cluster, centroids, candidate_centroids = (
            nearest_cluster,
            new_centroids,
            new_centroids,
        )

    squared_distances = [
        when(col("cluster") == idx, _squared_distance(mean))
        for idx, mean in centroids.items()
    ]
    distance = sqrt(coalesce(*squared_distances, lit(0.0))).alias("distance")
    return places_df.withColumn("cluster", cluster).select(
        "poi_hash", "visits", "cluster", distance
    )


def _build_hourly_profiles(sightings_df: DataFrame) -> DataFrame:
    hourly_shares = build_hourly_array("count_if(hour = {hour}) / count(*)")
    visits_df = (
        sightings_df.filter(col("poi_hash").isNotNull()).select(*VISIT_KEY).distinct()
    )
    return visits_df.groupBy("poi_hash").agg(
        row_count("visits"), hourly_shares.alias("profile")
    )


def _squared_distance(centroid: list[float]) -> Column:
    centroid_sql = ", ".join(f"{share!r}D" for share in centroid)
    diffs_sql = f"zip_with(profile, array({centroid_sql}), (own, other) -> own - other)"
    return expr(f"aggregate({diffs_sql}, 0D, (squares, gap) -> squares + gap * gap)")


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the ``squared`` distance to the nearest centroid and its ``cluster``."""
    distances = (
        struct(
            _squared_distance(centroid).alias("squared"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in centroids.items()
    )
    return array_min(array(*distances))


def _update_centroids(
    places_df: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[Centroids, float]:
    """Return each cluster's mean profile and the share of places that changed cluster."""
    cluster_stats = (
        places_df.withColumns({"cluster": cluster, "previous": previous_cluster})
        .groupBy("cluster")
        .agg(
            build_hourly_array("avg(profile[{hour}])").alias("mean"),
            row_count("places"),
            count_if(col("cluster") != col("previous")).alias("moved"),
        )
        .collect()
    )
    reassigned_share = sum(row.moved for row in cluster_stats) / max(
        1, sum(row.places for row in cluster_stats)
    )
    return {row.cluster: row.mean for row in cluster_stats}, reassigned_share


def _seed_empty_clusters(places_df: DataFrame, centroids: Centroids) -> Centroids:
    """Seed each empty cluster with the place farthest from its nearest existing centroid."""
    seeded_centroids = dict(centroids)
    for cluster_id in _CLUSTER_IDS:
        if seeded_centroids and cluster_id not in seeded_centroids:
            farthest_df = places_df.orderBy(
                _nearest_centroid(seeded_centroids)["squared"].desc(), "poi_hash"
            )
            seeded_centroids[cluster_id] = farthest_df.first().profile
    return seeded_centroids
