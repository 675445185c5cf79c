"""Reports on suspicious devices, computed from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footwatch.operators.fraud import clones, devices, scores
from footwatch.operators.visits.reports import load_sightings
from footwatch.sources.readers import Location, Sources


def unflagged_employees(spark: SparkSession, location: Location) -> DataFrame:
    """Find devices not flagged as employees that repeatedly spend a work shift at one place."""
    return devices.find_unflagged_employees(load_sightings(Sources(spark, location)))


def roaming_devices(spark: SparkSession, location: Location) -> DataFrame:
    """Find devices seen at an implausible number of places within one hour."""
    return devices.find_roaming_devices(load_sightings(Sources(spark, location)))


def cloned_device_clusters(spark: SparkSession, location: Location) -> DataFrame:
    """Find clusters of devices that share identical daily trajectories."""
    return clones.find_cloned_device_clusters(load_sightings(Sources(spark, location)))


def device_fraud_scores(spark: SparkSession, location: Location) -> DataFrame:
    """Return each device's fraud score, strongest signal and visits at risk."""
    sources = Sources(spark, location)
    return scores.compute_device_fraud_scores(
        sources["visits"], load_sightings(sources)
    )
