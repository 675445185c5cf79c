"""Freshness probes and status reporting for the monitored upstream components."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, least, lit, when

from footwatch.functions.conditions import first_match
from footwatch.functions.dates import date_literal, is_day_text, parse_day
from footwatch.operators.frames import create_literal_df, union_by_name
from footwatch.operators.freshness.rules import (
    parse_marker_days,
    last_written_day,
    latest_complete_day,
    latest_logged_day,
    latest_quorum_day,
    recently_dated,
    recently_written,
)
from footwatch.operators.visits.true_visits import COUNTRIES

FreshnessRule = Callable[[DataFrame, Sequence[str], date], DataFrame]


@dataclass(frozen=True)
class FreshnessProbe:
    """A freshness rule applied to the markers of selected jobs in one log database."""

    rule: FreshnessRule
    log_source: str
    log_keys: tuple[str, ...]

    def matches(self) -> Column:
        return (col("log_source") == self.log_source) & col("log_key").isin(
            *self.log_keys
        )


ProbeMap = Mapping[str, FreshnessProbe]


def build_visit_probes(countries: Sequence[str]) -> ProbeMap:
    """Build a probe for each country's hourly visits job."""
    log_keys = [f"visits_{country}" for country in countries]
    return {
        key: FreshnessProbe(latest_complete_day, "primary", (key,)) for key in log_keys
    }


# Probes for the status board components that write completion markers.
COMPONENT_PROBES = {
    "extract": FreshnessProbe(latest_quorum_day, "primary", ("extract_a", "extract_b")),
    "sl": FreshnessProbe(latest_complete_day, "secondary", ("location",)),
    "sciencecore": FreshnessProbe(
        latest_quorum_day, "secondary", ("core_a", "core_b", "core_c", "core_d")
    ),
    "sighting": FreshnessProbe(
        latest_quorum_day, "secondary", ("sightings_a", "sightings_b")
    ),
    "truevisit": FreshnessProbe(latest_complete_day, "primary", ("visits_us",)),
    "offline": FreshnessProbe(last_written_day, "primary", ("offline",)),
    "online": FreshnessProbe(last_written_day, "primary", ("online",)),
}

# Probes that determine the latest day each logged source is ready to load.
READINESS_PROBES = {
    "delivery": FreshnessProbe(latest_logged_day, "secondary", ("delivery",)),
    **build_visit_probes(COUNTRIES),
    "sightings": FreshnessProbe(
        latest_logged_day, "secondary", ("sightings_a", "sightings_b")
    ),
    "offline": FreshnessProbe(latest_logged_day, "primary", ("offline",)),
    "online": FreshnessProbe(latest_logged_day, "primary", ("online",)),
}

# The only component without markers. Its freshness is the latest day in its output table.
FINAL_COMPONENT = "final"

# Pushdown filters that limit the log scan for rules with a lookback window.
_LOOKBACK_FILTERS = {
    latest_complete_day: recently_written,
    latest_logged_day: recently_dated,
    latest_quorum_day: recently_dated,
}


def get_probe_markers(
    log_df: DataFrame, probes: ProbeMap, rule: FreshnessRule
) -> DataFrame:
    """Return parsed markers for the probes using ``rule``, with the probe name in ``component``."""
    rule_probes = {name: probe for name, probe in probes.items() if probe.rule is rule}
    log_keys = [key for probe in rule_probes.values() for key in probe.log_keys]
    components = array(
        *(when(probe.matches(), name) for name, probe in rule_probes.items())
    )
    return (
        parse_marker_days(log_df.filter(col("log_key").isin(log_keys)))
        .withColumn("component", explode(components.cast("array<string>")))
        .filter(col("component").isNotNull())
    )


def evaluate_probes(log_df: DataFrame, probes: ProbeMap, run_date: date) -> DataFrame:
    """Return one row per probe, with its name in ``component`` and a nullable ``latest_day``."""
    result_dfs = []
    for rule in dict.fromkeys(probe.rule for probe in probes.values()):
        filtered_df = (
            log_df.filter(_LOOKBACK_FILTERS[rule](run_date))
            if rule in _LOOKBACK_FILTERS
            else log_df
        )
        result_dfs.append(
            rule(get_probe_markers(filtered_df, probes, rule), ["component"], run_date)
        )
    return (
        union_by_name(
            [
                create_literal_df(log_df.sparkSession, component=list(probes)),
                *result_dfs,
            ]
        )
        .groupBy("component")
        .agg(F.max("ready_day").alias("latest_day"))
    )


def final_day(final_visits_df: DataFrame) -> date | None:
    """Return the latest day in the final output, ignoring malformed dates.

    If the table is partitioned by ``visit_date``, read only the latest partition, falling back to
    a full scan when that partition is empty.
    """

    def get_max_visit_date(df: DataFrame) -> date | None:
        dates_df = df.select("visit_date").distinct()
        return dates_df.agg(F.max(parse_day(col("visit_date")))).first()[0]

    partitions = set(
        re.findall("/visit_date=([^/]*)/", "\n".join(final_visits_df.inputFiles()))
    )
    last_partition = max(filter(is_day_text, partitions), default=None)
    partition_day = last_partition and get_max_visit_date(
        final_visits_df.filter(col("visit_date") >= last_partition)
    )
    return partition_day or get_max_visit_date(final_visits_df)


def get_latest_days(
    log_df: DataFrame, final_date: date | None, probes: ProbeMap, run_date: date
) -> DataFrame:
    """Union the output of :func:`evaluate_probes` with a row for the :func:`final_day` result."""
    final_df = create_literal_df(log_df.sparkSession, component=[FINAL_COMPONENT])
    day = date_literal(final_date) if final_date else lit(None).cast("date")
    return union_by_name(
        [
            evaluate_probes(log_df, probes, run_date),
            final_df.withColumn("latest_day", day),
        ]
    )


def _component_latest_day(component: str) -> Column:
    return F.max(when(col("component") == component, col("latest_day")))


def component_status(
    days_df: DataFrame, components: Sequence[str], run_date: date
) -> DataFrame:
    """Pivot :func:`get_latest_days` into one row with the run date and a column per component."""
    return days_df.agg(
        date_literal(run_date).alias("date_latest_refresh"),
        *(
            _component_latest_day(name).alias(f"date_latest_{name}")
            for name in components
        ),
    )


def compute_component_delays(
    days_df: DataFrame, run_date: date, max_lag_days: int = 3
) -> DataFrame:
    """Add ``lag_days`` and ``state`` (missing, late or ok) to :func:`get_latest_days` output."""
    lag = datediff(date_literal(run_date), "latest_day")
    state = first_match(
        {"missing": lag.isNull(), "late": lag > max_lag_days}, otherwise="ok"
    )
    return days_df.withColumns({"lag_days": lag, "state": state})


def get_common_ready_day(days_df: DataFrame) -> DataFrame:
    """Return one row with the latest day ready in both feeds, and in the final output as well."""

    def least_or_null(left: str, right: str) -> Column:
        return when(col(left).isNotNull() & col(right).isNotNull(), least(left, right))

    return (
        days_df.agg(
            *(
                _component_latest_day(name).alias(f"{name}_day")
                for name in ("online", "offline", FINAL_COMPONENT)
            )
        )
        .withColumn("common_day", least_or_null("online_day", "offline_day"))
        .withColumn("load_through", least_or_null("common_day", "final_day"))
        .select("online_day", "offline_day", "common_day", "final_day", "load_through")
    )
