"""Reports on observed store visits, computed from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footwatch.operators.attribution.reports import load_eligible_visits
from footwatch.operators.visits import audience, publishers, stays, true_visits
from footwatch.sources.readers import Location, Sources


def load_sightings(sources: Sources) -> DataFrame:
    """Load the valid sightings for the monitored countries."""
    return true_visits.get_valid_sightings(*sources.tables("visits", "publisher_dim"))


def true_visits_hourly(spark: SparkSession, location: Location) -> DataFrame:
    """Count true visits per country and local hour, in total and by publisher class."""
    return true_visits.count_true_visits_hourly(
        load_sightings(Sources(spark, location))
    )


def true_visits_daily(spark: SparkSession, location: Location) -> DataFrame:
    """Count true visits per country and day for all days, regardless of data readiness."""
    return true_visits.true_visits_daily(load_sightings(Sources(spark, location)))


def visit_filter_funnel(spark: SparkSession, location: Location) -> DataFrame:
    """Count the rows removed at each filtering step from raw visits to true visits."""
    sources = Sources(spark, location)
    return true_visits.build_visit_filter_funnel(
        *sources.tables("visits", "publisher_dim")
    )


def attributed_to_true_ratio(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the daily ratio of attributed visits to all true visits."""
    sources = Sources(spark, location)
    return true_visits.attributed_to_true_ratio(
        load_sightings(sources), load_eligible_visits(sources)
    )


def visit_stays(spark: SparkSession, location: Location) -> DataFrame:
    """Count stays by duration, showing how much hourly counting overstates visits."""
    return stays.summarise_visit_stays(load_sightings(Sources(spark, location)))


def publisher_contribution(spark: SparkSession, location: Location) -> DataFrame:
    """Count the true visits that each publisher reports and how many are exclusive to it."""
    sources = Sources(spark, location)
    return publishers.publisher_contribution(
        load_sightings(sources), sources["publisher_dim"]
    )


def publisher_overlap(spark: SparkSession, location: Location) -> DataFrame:
    """Find publishers that report the same visits, which can indicate resold data."""
    return publishers.publisher_overlap(load_sightings(Sources(spark, location)))


def publisher_dropouts(spark: SparkSession, location: Location) -> DataFrame:
    """Find days when a publisher's sightings fall below half its baseline, lowering true visits."""
    return publishers.detect_publisher_dropouts(
        load_sightings(Sources(spark, location))
    )


def place_visit_spikes(spark: SparkSession, location: Location) -> DataFrame:
    """Find days when a place's true visits spike, with the top publisher by visit count."""
    return publishers.place_visit_spikes(load_sightings(Sources(spark, location)))


def approx_unique_visitors(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate distinct devices per place and week, with rollups per week and country."""
    return audience.estimate_unique_visitors(load_sightings(Sources(spark, location)))


def approx_class_audience_overlap(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate weekly distinct devices per publisher class and the overlap between classes."""
    return audience.estimate_class_audience_overlap(
        load_sightings(Sources(spark, location))
    )


def approx_heavy_hitters(spark: SparkSession, location: Location) -> DataFrame:
    """Find the most frequent devices, places and publishers in the raw visit feed."""
    return audience.find_heavy_hitters(Sources(spark, location)["visits"])
