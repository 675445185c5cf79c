"""Batch job entry points. Each job writes its tables and returns the stored result.

If ``destination`` is omitted, the job writes to a new scratch directory on the cluster's shared storage.
``run_date`` defaults to :func:`~footwatch.config.default_run_date`.
Monitor jobs forward any extra ``options`` to :class:`~footwatch.plans.monitor.Monitor`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footwatch.config import default_run_date
from footwatch.operators.frames import union_by_name
from footwatch.operators.visits.audience import DEVICE_SKETCHES, estimate_rolling_reach
from footwatch.plans import ingest, screening
from footwatch.plans.accounts import AccountJob
from footwatch.plans.dashboard import Dashboard
from footwatch.plans.monitor import Monitor
from footwatch.sources.readers import Location, Sources
from footwatch.sources.tables import Destination
from footwatch.streaming.visits import start_device_sketch_stream


def _resolve_io(
    spark: SparkSession, location: Location, destination: Destination | None
) -> tuple[Sources, Destination]:
    return Sources(spark, location), destination or Destination.scratch(spark)


def _resolve_io_and_run_date(
    spark: SparkSession,
    location: Location,
    destination: Destination | None,
    run_date: date | None,
) -> tuple[Sources, Destination, date]:
    return *_resolve_io(spark, location, destination), run_date or default_run_date()


def monitor_refresh_run(
    spark: SparkSession,
    location: Location,
    destination: Destination | None = None,
    run_date: date | None = None,
    **options: object,
) -> DataFrame:
    """Refresh all five monitor tables and return a summary of each."""
    monitor = Monitor(
        *_resolve_io_and_run_date(spark, location, destination, run_date), **options
    )
    monitor.run()
    return monitor.summary()


def campaign_monitor_refresh(
    spark: SparkSession,
    location: Location,
    destination: Destination | None = None,
    run_date: date | None = None,
    **options: object,
) -> DataFrame:
    """Refresh daily impressions for tracked ad groups through the latest ready delivery day."""
    monitor = Monitor(
        *_resolve_io_and_run_date(spark, location, destination, run_date), **options
    )
    return monitor.refresh_campaign_monitor().read()


def true_visits_refresh(
    spark: SparkSession,
    location: Location,
    destination: Destination | None = None,
    run_date: date | None = None,
    **options: object,
) -> DataFrame:
    """Refresh each country's daily true visits through its latest complete day."""
    monitor = Monitor(
        *_resolve_io_and_run_date(spark, location, destination, run_date), **options
    )
    return union_by_name(table.read() for table in monitor.refresh_true_visits())


def visits_comparison_refresh(
    spark: SparkSession,
    location: Location,
    destination: Destination | None = None,
    run_date: date | None = None,
    **options: object,
) -> DataFrame:
    """Refresh the daily comparison of offline and online visits."""
    monitor = Monitor(
        *_resolve_io_and_run_date(spark, location, destination, run_date), **options
    )
    return monitor.refresh_visits_comparison().read()


def component_status_refresh(
    spark: SparkSession,
    location: Location,
    destination: Destination | None = None,
    run_date: date | None = None,
    **options: object,
) -> DataFrame:
    """Write each upstream component's latest completed day to the run date's partition."""
    monitor = Monitor(
        *_resolve_io_and_run_date(spark, location, destination, run_date), **options
    )
    return monitor.refresh_component_status().read()


def backfill_plan(
    spark: SparkSession,
    location: Location,
    destination: Destination | None = None,
    run_date: date | None = None,
    stored_days: Mapping[str, date] | None = None,
    **options: object,
) -> DataFrame:
    """List the pending days and partition paths of each monitor table, without loading them."""
    monitor = Monitor(
        *_resolve_io_and_run_date(spark, location, destination, run_date), **options
    )
    return monitor.pending_loads(stored_days)


def account_enablement_run(
    spark: SparkSession,
    location: Location,
    destination: Destination | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Overwrite both account snapshots and count the enrolled and default-enabled accounts."""
    return AccountJob(
        *_resolve_io_and_run_date(spark, location, destination, run_date)
    ).run()


def enrolled_accounts_snapshot(
    spark: SparkSession,
    location: Location,
    destination: Destination | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish the accounts that were explicitly enrolled in the new workflow."""
    return AccountJob(
        *_resolve_io_and_run_date(spark, location, destination, run_date)
    ).publish_enrolled()


def new_accounts_snapshot(
    spark: SparkSession,
    location: Location,
    destination: Destination | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish the accounts that are enabled by default."""
    return AccountJob(
        *_resolve_io_and_run_date(spark, location, destination, run_date)
    ).publish_new()


def enabled_account_merge(
    spark: SparkSession,
    location: Location,
    destination: Destination | None = None,
    run_date: date | None = None,
    earlier_runs: Sequence[date] = (),
) -> DataFrame:
    """Upsert the enabled accounts into the registry, first catching up on any earlier runs."""
    *io_args, run_date = _resolve_io_and_run_date(
        spark, location, destination, run_date
    )
    for day in sorted(day for day in earlier_runs if day < run_date):
        AccountJob(*io_args, day).update_registry()
    return AccountJob(*io_args, run_date).update_registry()


def dashboard_overview(
    spark: SparkSession,
    location: Location,
    destination: Destination | None = None,
    run_date: date | None = None,
    **options: object,
) -> DataFrame:
    """Run the monitor and the account job, then return the daily overview metrics."""
    sources, destination, run_date = _resolve_io_and_run_date(
        spark, location, destination, run_date
    )
    monitor = Monitor(sources, destination, run_date, **options)
    monitor.run()
    AccountJob(sources, destination, run_date).publish()
    return Dashboard(sources, destination).overview(monitor.countries)


def stored_campaign_scorecard(
    spark: SparkSession,
    location: Location,
    destination: Destination | None = None,
    run_date: date | None = None,
    **options: object,
) -> DataFrame:
    """Refresh the delivery, comparison and account tables, then return the weekly campaign scorecard."""
    sources, destination, run_date = _resolve_io_and_run_date(
        spark, location, destination, run_date
    )
    Monitor(sources, destination, run_date, **options).run(
        "campaign_monitor", "visits_comparison"
    )
    AccountJob(sources, destination, run_date).publish()
    return Dashboard(sources, destination).campaign_scorecard()


def visits_ingest_validation(
    spark: SparkSession, location: Location, destination: Destination | None = None
) -> DataFrame:
    """Validate newly arrived visit files, and count all stored rows by load date and outcome."""
    sources, destination = _resolve_io(spark, location, destination)
    ingest.ingest_visits(sources.stream("visits"), destination)
    return ingest.count_visit_outcomes(destination)


def attribution_feed_validation(
    spark: SparkSession, location: Location, destination: Destination | None = None
) -> DataFrame:
    """Validate newly arrived attribution files and return the quarantined rows."""
    sources, destination = _resolve_io(spark, location, destination)
    streams = sources.stream("offline_visits"), sources.stream("online_visits")
    ingest.ingest_feeds(*streams, destination)
    return ingest.read_feed_quarantine(destination)


def visit_fraud_screening(
    spark: SparkSession, location: Location, destination: Destination | None = None
) -> DataFrame:
    """Write every true visit as cleared or quarantined, and count each day's verdicts."""
    return screening.count_verdicts(
        screening.screen_visits(*_resolve_io(spark, location, destination))
    )


def approx_rolling_reach(
    spark: SparkSession, location: Location, destination: Destination | None = None
) -> DataFrame:
    """Add new visit files to the daily device sketches, and estimate 1, 7 and 31-day reach."""
    sources, destination = _resolve_io(spark, location, destination)
    start_device_sketch_stream(
        sources.stream("visits"), sources, destination
    ).awaitTermination()
    return estimate_rolling_reach(destination.daily(DEVICE_SKETCHES).read())
