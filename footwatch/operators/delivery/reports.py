"""Ad delivery reports, computed from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footwatch.operators.attribution.reports import load_eligible_visits
from footwatch.operators.delivery import monitor, response
from footwatch.sources.readers import Location, Sources

_MONITOR_TABLES = ("ad_delivery", "adgroup_dim", "adgroup_budget", "adgroup_targeting")


def load_monitored_impressions(sources: Sources) -> DataFrame:
    """Load impressions per tracked ad group and day."""
    return response.daily_monitored_impressions(
        *sources.tables("ad_delivery", "adgroup_dim")
    )


def campaign_monitor(spark: SparkSession, location: Location) -> DataFrame:
    """Return daily impressions per tracked ad group, regardless of whether each day is ready."""
    return monitor.campaign_monitor(*Sources(spark, location).tables(*_MONITOR_TABLES))


def adgroup_fanout_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Find ad groups whose reported impressions are inflated by multiple budget or device rows."""
    return monitor.adgroup_fanout_audit(
        *Sources(spark, location).tables(*_MONITOR_TABLES)
    )


def visit_rate_by_device(spark: SparkSession, location: Location) -> DataFrame:
    """Return attributed visits per thousand impressions by week and device type."""
    sources = Sources(spark, location)
    return response.compute_visit_rate_by_device(
        load_monitored_impressions(sources),
        load_eligible_visits(sources),
        sources["adgroup_targeting"],
    )


def visits_without_delivery(spark: SparkSession, location: Location) -> DataFrame:
    """Find visits attributed to ad groups with no impressions that day or in the prior two weeks."""
    sources = Sources(spark, location)
    return response.find_visits_without_delivery(
        load_eligible_visits(sources), sources["ad_delivery"]
    )


def delivery_without_visits(spark: SparkSession, location: Location) -> DataFrame:
    """Find streaks of three or more days where a tracked ad group has delivery but no feed rows."""
    sources = Sources(spark, location)
    return response.find_delivery_without_visits(
        load_monitored_impressions(sources), load_eligible_visits(sources)
    )
