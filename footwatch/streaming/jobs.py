"""Entry points for the streaming jobs. Each reads its source directories as file streams."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from footwatch.sources.readers import Sources
from footwatch.sources.tables import Destination
from footwatch.streaming import delivery, feeds, markers, visits


def true_visits(
    sources: Sources, destination: Destination, every: str | None
) -> StreamingQuery:
    """Incrementally update hourly true visits and quarantine very late rows."""
    return visits.start_true_visits_stream(
        sources.stream("visits"), sources, destination, every
    )


def campaign_monitor(
    sources: Sources, destination: Destination, every: str | None
) -> StreamingQuery:
    """Incrementally update daily impressions for tracked ad groups."""
    return delivery.start_delivery_stream(
        sources.stream("ad_delivery"), sources, destination, every
    )


def feed_deviation(
    sources: Sources, destination: Destination, every: str | None
) -> StreamingQuery:
    """Incrementally update each tenant's daily deviation between the offline and online feeds."""
    streams = sources.stream("offline_visits"), sources.stream("online_visits")
    return feeds.start_feed_deviation_stream(*streams, sources, destination, every)


def spike_alerts(
    sources: Sources, destination: Destination, every: str | None
) -> StreamingQuery:
    """Open and retract alerts for spikes in each campaign's online visits."""
    return feeds.start_spike_alert_stream(
        sources.stream("online_visits"), destination, every
    )


def day_completeness(
    sources: Sources, destination: Destination, every: str | None
) -> StreamingQuery:
    """Record when each hourly job completes a day."""
    return markers.follow_day_completeness(
        sources.stream("status_log"), destination, every
    )


def released_days(
    sources: Sources, destination: Destination, every: str | None
) -> StreamingQuery:
    """Load a country's true visits for a day as soon as every hour has a completion marker."""
    return markers.load_released_days(
        sources.stream("status_log"), sources, destination, every
    )


STREAMS = {
    "true_visits": true_visits,
    "campaign_monitor": campaign_monitor,
    "feed_deviation": feed_deviation,
    "spike_alerts": spike_alerts,
    "day_completeness": day_completeness,
    "released_days": released_days,
}
