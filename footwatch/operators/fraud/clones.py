"""Detection of cloned devices, which share identical daily trajectories.

A trajectory is the set of a device's (hour, place) steps on one day. Trajectories are compared by
step count and a 128-bit fingerprint built by aggregation, so none is ever collected into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from footwatch.functions.measures import row_count
from footwatch.operators.fraud.components import connected_components
from footwatch.operators.fraud.devices import deduplicate_steps
from footwatch.operators.joins import broadcast_if_small, join_lookup
from footwatch.sources.folders import materialize

MIN_TRAJECTORY_STEPS = 3

_FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")
_TRAJECTORY_KEY = (*_FINGERPRINT_COLUMNS, "steps", "visit_day")


def trajectory_step_columns() -> dict[str, Column]:
    """Return one distinct step's summary columns, to merge with :func:`trajectory_merge_aggs`."""
    place_hash = xxhash64("poi_hash")
    fingerprints = {
        name: xxhash64(lit(name), "hour", "poi_hash") for name in _FINGERPRINT_COLUMNS
    }
    return {
        **fingerprints,
        "steps": lit(1),
        "lowest_place": place_hash,
        "highest_place": place_hash,
    }


def trajectory_merge_aggs() -> list[Column]:
    """Return commutative, associative aggregates that merge the summaries of distinct steps."""
    return [
        *(bit_xor(name).alias(name) for name in _FINGERPRINT_COLUMNS),
        F.sum("steps").alias("steps"),
        F.min("lowest_place").alias("lowest_place"),
        F.max("highest_place").alias("highest_place"),
    ]


def find_replayed_device_days(device_days: DataFrame) -> DataFrame:
    """Find device days with a shared trajectory; ``first_uid`` is the smallest uid sharing it.

    A trajectory needs at least ``MIN_TRAJECTORY_STEPS`` steps and more than one place, since
    shorter ones can match by chance.
    """
    has_multiple_places = col("lowest_place") != col("highest_place")
    candidates = device_days.filter(
        (col("steps") >= MIN_TRAJECTORY_STEPS) & has_multiple_places
    )
    trajectories = materialize(candidates.select("uid", *_TRAJECTORY_KEY))
    shared_trajectories = (
        trajectories.groupBy(*_TRAJECTORY_KEY)
        .agg(F.min("uid").alias("first_uid"), row_count("devices"))
        .filter(col("devices") > 1)
    )
    return join_lookup(trajectories, shared_trajectories, _TRAJECTORY_KEY).select(
        "uid", "visit_day", "first_uid"
    )


def find_cloned_device_clusters(
    sightings: DataFrame, *, may_repeat: bool = True
) -> DataFrame:
    """Cluster devices connected by shared trajectories, using the smallest uid as the cluster id.

    Devices that share a trajectory are linked to the smallest uid among them rather than pairwise.
    For ``may_repeat``, see :func:`deduplicate_steps`.
    """
    device_days = (
        deduplicate_steps(sightings, may_repeat=may_repeat)
        .withColumns(trajectory_step_columns())
        .groupBy("uid", "visit_day")
        .agg(*trajectory_merge_aggs())
    )
    edges = find_replayed_device_days(device_days).select("uid", "first_uid")
    members = materialize(connected_components(edges).toDF("uid", "cluster_id"))
    cluster_sizes = materialize(
        members.groupBy("cluster_id").agg(row_count("cluster_size"))
    )
    members_with_size = join_lookup(
        members, broadcast_if_small(cluster_sizes), "cluster_id"
    )
    return members_with_size.select("uid", "cluster_id", "cluster_size")
