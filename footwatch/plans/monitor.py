"""The daily monitor run: refreshes five tables, each through its own source's latest ready day."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from footwatch.functions.dates import DateRange
from footwatch.functions.measures import sum_or_zero
from footwatch.operators.frames import create_literal_df, union_by_name
from footwatch.operators.freshness import status
from footwatch.operators.visits.true_visits import COUNTRIES
from footwatch.plans.daily import DailyJob, get_days_to_load, list_load_partitions
from footwatch.plans.recipes import (
    CAMPAIGN_MONITOR,
    VISITS_COMPARISON,
    TableSpec,
    true_visits_recipe,
    build_true_visits_for_ranges,
)
from footwatch.session import default_settings, run_concurrently
from footwatch.sources.folders import materialize
from footwatch.sources.readers import Sources
from footwatch.sources.tables import (
    WRITE_SETTINGS,
    DailyTable,
    Destination,
    TableLayout,
)

# Listed in the column order of the status table.
_STATUS_COMPONENTS = (
    "extract",
    "sl",
    "sciencecore",
    "sighting",
    "truevisit",
    "offline",
    status.FINAL_COMPONENT,
    "online",
)

COMPONENT_STATUS = TableLayout(
    "component_status",
    {f"date_latest_{name}": "date" for name in ("refresh", *_STATUS_COMPONENTS)},
    day_column="date_latest_refresh",
)


class RefreshError(RuntimeError):
    """Raised when steps fail. ``failures`` maps each to its error; the other steps' output is saved."""

    def __init__(self, failures: Mapping[str, BaseException]) -> None:
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in failures.items())
        )
        self.failures = dict(failures)


@dataclass(frozen=True)
class Monitor:
    """A single run of the monitor.

    An initial load begins at ``start_date``. If ``wait_for_feeds`` is set, the comparison only
    loads through the latest day that both feeds have logged.
    """

    sources: Sources
    destination: Destination
    run_date: date
    start_date: date = date.min
    countries: Sequence[str] = COUNTRIES
    wait_for_feeds: bool = False
    _probing: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def run(self, *step_names: str) -> None:
        """Run the named refresh steps concurrently, or all steps if none are named.

        A failed step does not stop the others, but the run then raises :class:`RefreshError`.
        """
        steps: dict[str, Callable[[], object]] = {
            "campaign_monitor": self.refresh_campaign_monitor,
            "component_status": self.refresh_component_status,
            "visits_comparison": self.refresh_visits_comparison,
            "true_visits": self.refresh_true_visits,
        }
        failures: dict[str, Exception] = {}

        def run_step(name: str) -> None:
            try:
                steps[name]()
            except Exception as error:
                failures[name] = error

        self._for_each(step_names or steps, run_step)
        if failures:
            raise RefreshError(failures) from next(iter(failures.values()))

    def refresh_campaign_monitor(self) -> DailyTable:
        """Load delivery through the latest day that the delivery job has logged."""
        job = self._job(CAMPAIGN_MONITOR)
        job.refresh(self._ready_days("delivery")["delivery"], self.start_date)
        return job.table

    def refresh_visits_comparison(self) -> DailyTable:
        """Load the comparison through the latest day of the final visit output.

        That day is determined after the run has listed the output's files or discovered its partitions.
        """
        job = self._job(VISITS_COMPARISON)
        job.refresh(
            self._ready_days(status.FINAL_COMPONENT)[status.FINAL_COMPONENT],
            self.start_date,
        )
        return job.table

    def refresh_true_visits(self) -> list[DailyTable]:
        """Load each country through its latest complete day, using a single scan of the visits."""
        jobs = {
            country: self._job(true_visits_recipe(country))
            for country in self.countries
        }
        ready_days = self._ready_days(*(f"visits_{country}" for country in jobs))
        load_ranges = {
            country: days
            for country, job in jobs.items()
            if (
                days := job.missing_days(
                    ready_days[f"visits_{country}"], self.start_date
                )
            )
        }
        counts_df = (
            materialize(build_true_visits_for_ranges(self.sources, load_ranges))
            if load_ranges
            else None
        )

        def publish_country(country: str) -> None:
            if country in load_ranges:
                jobs[country].store(counts_df.filter(col("country") == country))
            else:
                jobs[country].table.register()

        self._for_each(jobs, publish_country)
        return [job.table for job in jobs.values()]

    def refresh_component_status(self) -> DailyTable:
        """Write each component's latest day to the run date's partition, overwriting any earlier run."""
        log_df = self.sources["status_log"]
        latest_days = status.get_latest_days(
            log_df, self._final_day(), status.COMPONENT_PROBES, self.run_date
        )
        table = self.destination.daily(COMPONENT_STATUS)
        table.replace_days(
            status.component_status(latest_days, _STATUS_COMPONENTS, self.run_date)
        )
        return table

    def pending_loads(self, stored_days: Mapping[str, date] | None = None) -> DataFrame:
        """List the days and partition paths a run would load, newest first, without loading them.

        ``stored_days`` maps each table to its latest loaded day; by default this is read from the
        destination. Without a ``start_date``, an empty table is planned from its source's first day.
        """
        specs, ranges = self._recipes(), {}
        for probe_name, ready_day in self._ready_days(*specs).items():
            job, table_name = (
                self._job(specs[probe_name]),
                specs[probe_name].layout.name,
            )
            last_loaded_day = (
                job.newest_day() if stored_days is None else stored_days.get(table_name)
            )
            days = get_days_to_load(last_loaded_day, ready_day, self.start_date)
            if days and days.first == date.min:
                days = next(
                    (DateRange(first, days.last) for first in job.source_days(days)),
                    None,
                )
            if days:
                ranges[table_name] = days
        return list_load_partitions(self.sources.spark, ranges)

    def summary(self) -> DataFrame:
        """Return one row per table with its row count, day count, date range and measure total."""
        measures = [
            (spec.layout, col(spec.measure)) for spec in self._recipes().values()
        ]
        measures.append((COMPONENT_STATUS, lit(None).cast("long")))
        daily_dfs = [
            self.destination.daily(layout)
            .read()
            .groupBy(
                lit(layout.name).alias("table_name"),
                col(layout.day_column).alias("day"),
            )
            .agg(count(lit(1)).alias("rows"), F.sum(measure).alias("measure"))
            for layout, measure in measures
        ]
        names_df = create_literal_df(
            self.sources.spark, table_name=[layout.name for layout, _ in measures]
        )
        return (
            union_by_name([names_df, *daily_dfs])
            .groupBy("table_name")
            .agg(
                sum_or_zero("rows").alias("stored_rows"),
                count("day").alias("stored_days"),
                F.min("day").alias("first_day"),
                F.max("day").alias("last_day"),
                F.sum("measure").alias("measure_total"),
            )
        )

    def _for_each(self, names: Iterable[str], step: Callable[[str], None]) -> None:
        # Apply the write settings around all steps, so one cannot reset them while another is running.
        with default_settings(self.sources.spark, WRITE_SETTINGS):
            run_concurrently(self.sources.spark, step, names)

    def _recipes(self) -> dict[str, TableSpec]:
        """Return the specs of the loaded tables, keyed by readiness probe name."""
        visit_specs = {
            f"visits_{country}": true_visits_recipe(country)
            for country in self.countries
        }
        return {
            "delivery": CAMPAIGN_MONITOR,
            status.FINAL_COMPONENT: VISITS_COMPARISON,
            **visit_specs,
        }

    def _job(self, spec: TableSpec) -> DailyJob:
        return DailyJob(spec, self.sources, self.destination)

    def _ready_days(self, *names: str) -> dict[str, date | None]:
        """Return the latest loadable day for each named probe. Used for both planning and loading."""
        feeds = (
            ["online", "offline"]
            if self.wait_for_feeds and status.FINAL_COMPONENT in names
            else []
        )
        all_probes = {
            **status.READINESS_PROBES,
            **status.build_visit_probes(self.countries),
        }
        probes = {
            name: all_probes[name]
            for name in (*names, *feeds)
            if name != status.FINAL_COMPONENT
        }
        ready_days = {}
        if probes:
            log_df = self.sources["status_log"]
            ready_days = dict(
                status.evaluate_probes(log_df, probes, self.run_date).collect()
            )
        if status.FINAL_COMPONENT in names:
            upstream_days = [self._final_day(), *map(ready_days.pop, feeds)]
            ready_days[status.FINAL_COMPONENT] = (
                None if None in upstream_days else min(upstream_days)
            )
        return ready_days

    def _final_day(self) -> date | None:
        """Return the latest final visit day. The lock ensures concurrent steps compute it only once."""
        with self._probing:
            return self._newest_final_day

    @cached_property
    def _newest_final_day(self) -> date | None:
        return status.final_day(self.sources["final_visits"])
