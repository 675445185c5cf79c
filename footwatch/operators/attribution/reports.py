"""Attribution feed reports, computed from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footwatch.functions.dates import DateRange
from footwatch.operators.attribution import comparison, feeds, spikes, trends
from footwatch.sources.readers import Location, Sources


def load_eligible_visits(sources: Sources) -> DataFrame:
    """Load the eligible rows from the offline and online feeds."""
    return feeds.union_eligible_feeds(
        *sources.tables("offline_visits", "online_visits")
    )


def load_comparison(sources: Sources, *attributes: str) -> DataFrame:
    """Load offline and online visit totals with only the requested campaign ``attributes``."""
    offline, online, campaigns = sources.tables(
        "offline_visits", "online_visits", "campaign_dim"
    )
    feed_pairs = comparison.aggregate_feed_pairs(
        feeds.union_eligible_feeds(offline, online)
    )
    return comparison.build_comparison(feed_pairs, campaigns, attributes)


def attributed_visits_by_feed(spark: SparkSession, location: Location) -> DataFrame:
    """Return visits per feed, day, campaign and ad group, including keys the comparison drops."""
    sources = Sources(spark, location)
    return feeds.attributed_visits(
        load_eligible_visits(sources), sources["publisher_dim"]
    )


def visits_comparison(
    spark: SparkSession,
    location: Location,
    days: DateRange = DateRange(),
    campaign_id: int | None = None,
) -> DataFrame:
    """Compare offline and online visits, regardless of whether each day is ready.

    The ``days`` and ``campaign_id`` filters are pushed down to the feed scans.
    """
    sources = Sources(spark, location)
    feed_dfs = [
        sources.within(table, days) for table in ("offline_visits", "online_visits")
    ]
    if campaign_id is not None:
        feed_dfs = [df.filter(df["campaign_id"] == campaign_id) for df in feed_dfs]
    return comparison.visits_comparison(
        feeds.union_eligible_feeds(*feed_dfs),
        *sources.tables("publisher_dim", "campaign_dim"),
    )


def visit_trend(spark: SparkSession, location: Location) -> DataFrame:
    """Daily visits under both feeds and how far they deviate."""
    return trends.visit_trend(load_comparison(Sources(spark, location)))


def visit_breakdown(spark: SparkSession, location: Location) -> DataFrame:
    """Return both feeds' visits by tenant and campaign, with subtotals and a grand total."""
    return trends.visit_breakdown(
        load_comparison(Sources(spark, location), "tenant_id")
    )


def top_campaign_deviations(spark: SparkSession, location: Location) -> DataFrame:
    """Return the five campaigns per tenant and week with the largest difference between feeds."""
    return trends.top_campaign_deviations(
        load_comparison(Sources(spark, location), "tenant_id")
    )


def deviation_streaks(spark: SparkSession, location: Location) -> DataFrame:
    """Find streaks of three or more days on which a campaign's feeds differ by over 20%."""
    return trends.deviation_streaks(load_comparison(Sources(spark, location)))


def campaign_visit_spikes(spark: SparkSession, location: Location) -> DataFrame:
    """Return daily campaign visits per feed, flagging those over twice the past week's mean."""
    return spikes.campaign_visit_spikes(load_comparison(Sources(spark, location)))


def tenant_spike_drivers(spark: SparkSession, location: Location) -> DataFrame:
    """Return the top three campaigns contributing to each spike in a tenant's offline visits."""
    sources = Sources(spark, location)
    eligible_visits = feeds.filter_eligible_rows(sources["offline_visits"], "offline")
    return spikes.tenant_spike_drivers(eligible_visits, sources["campaign_dim"])


def feed_reconciliation(spark: SparkSession, location: Location) -> DataFrame:
    """Classify each day's eligible visits as equal, different, one-sided or unknown."""
    sources = Sources(spark, location)
    return comparison.feed_reconciliation(
        load_eligible_visits(sources), sources["campaign_dim"]
    )


def exposure_lag_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Return each feed's visits by exposure type, lag bucket and eligibility."""
    sources = Sources(spark, location)
    return feeds.exposure_lag_profile(
        *sources.tables("offline_visits", "online_visits")
    )


def publisher_feed_gap(spark: SparkSession, location: Location) -> DataFrame:
    """Return the weekly deviation between the feeds for each publisher."""
    sources = Sources(spark, location)
    return comparison.publisher_feed_gap(
        load_eligible_visits(sources), sources["publisher_dim"]
    )


def approx_deviation_quantiles(spark: SparkSession, location: Location) -> DataFrame:
    """Return approximate daily quantiles of ad group deviations, which daily totals can mask."""
    return comparison.deviation_quantiles(
        load_eligible_visits(Sources(spark, location))
    )
