"""Model-based reports, computed from the source tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from footwatch.config import default_run_date
from footwatch.operators.accounts.reports import accounts_from
from footwatch.operators.attribution.comparison import aggregate_feed_pairs
from footwatch.operators.attribution.feeds import filter_eligible_rows
from footwatch.operators.attribution.reports import load_eligible_visits
from footwatch.operators.delivery.reports import load_monitored_impressions
from footwatch.operators.models import (
    causes,
    dayparts,
    effects,
    employees,
    forecasts,
    shifts,
)
from footwatch.operators.visits.reports import load_sightings
from footwatch.sources.readers import Location, Sources


def _feed(sources: Sources, feed: str) -> DataFrame:
    return filter_eligible_rows(sources[f"{feed}_visits"], feed)


def _get_last_training_day(run_date: date, checked_days: int) -> date:
    """Return the last training day, holding out the ``checked_days`` days before the run date."""
    return run_date - timedelta(checked_days + 1)


def visit_day_effects(spark: SparkSession, location: Location) -> DataFrame:
    """Decompose offline visits into a campaign level, a day factor and a residual."""
    return effects.visit_day_effects(_feed(Sources(spark, location), "offline"))


def feed_gap_factors(spark: SparkSession, location: Location) -> DataFrame:
    """Decompose the offline-to-online ratio into campaign and publisher factors."""
    return effects.feed_gap_factors(load_eligible_visits(Sources(spark, location)))


def feed_calibration_fit(spark: SparkSession, location: Location) -> DataFrame:
    """Fit each tenant's online-to-offline calibration factor and report its error."""
    sources = Sources(spark, location)
    return effects.feed_calibration_fit(
        aggregate_feed_pairs(load_eligible_visits(sources)), sources["campaign_dim"]
    )


def campaign_level_shifts(spark: SparkSession, location: Location) -> DataFrame:
    """Split each campaign's daily offline visits into segments with a stable mean."""
    return shifts.detect_campaign_level_shifts(
        _feed(Sources(spark, location), "offline")
    )


def campaign_visit_forecast(
    spark: SparkSession,
    location: Location,
    run_date: date | None = None,
    checked_days: int = 7,
) -> DataFrame:
    """Compare each active campaign's recent online visits with an out-of-sample forecast."""
    run_date = run_date or default_run_date()
    online_visits = _feed(Sources(spark, location), "online")
    last_training_day = _get_last_training_day(run_date, checked_days)
    return forecasts.forecast_campaign_visits(
        online_visits, last_training_day, checked_days
    )


def expected_visits_model(
    spark: SparkSession,
    location: Location,
    run_date: date | None = None,
    checked_days: int = 16,
) -> DataFrame:
    """Compare recent online visits per ad group and day with those predicted from ad delivery."""
    run_date = run_date or default_run_date()
    sources = Sources(spark, location)
    return forecasts.predict_expected_visits(
        load_monitored_impressions(sources),
        _feed(sources, "online"),
        sources["adgroup_targeting"],
        _get_last_training_day(run_date, checked_days),
    )


def employee_classifier(
    spark: SparkSession, location: Location, run_date: date | None = None
) -> DataFrame:
    """Score the latest month's device-place pairs by similarity to previously flagged employees."""
    run_date = run_date or default_run_date()
    latest_month = (run_date - timedelta(1)).replace(day=1)
    return employees.compute_employee_scores(
        Sources(spark, location)["visits"], latest_month
    )


def place_daypart_clusters(spark: SparkSession, location: Location) -> DataFrame:
    """Cluster places by visit time of day and report each place's distance from the centroid."""
    return dayparts.cluster_places_by_daypart(load_sightings(Sources(spark, location)))


def spike_root_causes(spark: SparkSession, location: Location) -> DataFrame:
    """Rank the likely root causes of each campaign spike in either feed, with their evidence."""
    sources = Sources(spark, location)
    return causes.rank_spike_root_causes(
        load_eligible_visits(sources),
        *sources.tables("ad_delivery", "status_log", "campaign_dim"),
        accounts_from(sources),
        sources["publisher_dim"],
    )
