"""Four freshness rules that derive a job's latest ready day from its completion markers.

The rules intentionally use different criteria. Each takes the output of :func:`parse_marker_days`,
the grouping columns that identify a job and the run date, and returns one ``ready_day`` per job.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, to_date, when

from footwatch.functions.conditions import is_true
from footwatch.functions.dates import HOURS, date_from_parts, date_literal
from footwatch.functions.measures import row_count

# Length of the lookback window, and the minimum number of markers per hour for a quorum.
LOOKBACK_DAYS = 31
QUORUM = 2

JOB_KEY = ("log_source", "log_key")


def parse_marker_days(log_df: DataFrame) -> DataFrame:
    """Return markers with a non-null ``log_key``, adding ``marker_day`` (null for invalid dates)."""
    marker_day = date_from_parts(col("log_year"), col("log_month"), col("log_day"))
    keyed_df = log_df.filter(col("log_key").isNotNull())
    return keyed_df.select(
        *JOB_KEY, marker_day.alias("marker_day"), "log_hour", "written_at"
    )


def filter_hourly_markers(markers: DataFrame) -> DataFrame:
    """Keep markers that have both a day and an hour."""
    return markers.filter(col("log_hour").isNotNull() & col("marker_day").isNotNull())


def is_recent(day: Column, run_date: date) -> Column:
    """Check whether a day is less than ``LOOKBACK_DAYS`` old. Days after the run date also pass."""
    return day > date_literal(run_date - timedelta(LOOKBACK_DAYS))


def get_lookback_start(run_date: date) -> date:
    return run_date - timedelta(LOOKBACK_DAYS - 1)


def recently_written(run_date: date) -> Column:
    """Build a pushdown-friendly predicate for raw markers written since the lookback start."""
    return col("written_at") >= date_literal(get_lookback_start(run_date)).cast(
        "timestamp_ntz"
    )


def recently_dated(run_date: date) -> Column:
    """Build a pushdown-friendly predicate for raw markers dated on or after the lookback start."""
    start = get_lookback_start(run_date)
    year = col("log_year")
    month = col("log_month")
    day = col("log_day")
    on_or_after_month_day = (month > start.month) | (
        (month == start.month) & (day >= start.day)
    )
    return (year > start.year) | ((year == start.year) & on_or_after_month_day)


def _max_day_where(condition: Column) -> Column:
    return F.max(when(condition, col("marker_day")))


def latest_complete_day(
    markers: DataFrame, by: Sequence[str], run_date: date
) -> DataFrame:
    """Return the latest day with exactly 24 recently written hourly markers.

    This counts markers rather than distinct hours, so a retry can disqualify a complete day or
    mask a missing hour.
    """
    is_recent_hourly = col("log_hour").isNotNull() & is_recent(
        to_date("written_at"), run_date
    )
    return (
        markers.groupBy(*by, "marker_day")
        .agg(count_if(is_recent_hourly).alias("markers"))
        .groupBy(*by)
        .agg(_max_day_where(col("markers") == len(HOURS)).alias("ready_day"))
    )


def latest_logged_day(
    markers: DataFrame, by: Sequence[str], run_date: date
) -> DataFrame:
    """Return the latest recent day with any marker, regardless of when it was written."""
    latest_day = _max_day_where(is_recent(col("marker_day"), run_date))
    return markers.groupBy(*by).agg(latest_day.alias("ready_day"))


def compute_quorum_progress(
    markers: DataFrame, by: Sequence[str], run_date: date
) -> DataFrame:
    """Count the hours with any marker and the hours with a quorum for each recent day."""
    latest_finished_day = _max_day_where(col("is_finished")).over(
        Window.partitionBy(*by)
    )
    return (
        filter_hourly_markers(markers)
        .filter(is_recent(col("marker_day"), run_date))
        .groupBy(*by, "marker_day", "log_hour")
        .agg(row_count("markers"))
        .groupBy(*by, "marker_day")
        .agg(
            row_count("hours_seen"),
            count_if(col("markers") >= QUORUM).alias("quorum_hours"),
        )
        .withColumn("is_finished", col("quorum_hours") == len(HOURS))
        .withColumn("is_latest", is_true(col("marker_day") == latest_finished_day))
    )


def latest_quorum_day(
    markers: DataFrame, by: Sequence[str], run_date: date
) -> DataFrame:
    """Return the latest recent day on which exactly 24 hours have a quorum of markers."""
    progress_df = compute_quorum_progress(markers, by, run_date)
    return progress_df.groupBy(*by).agg(
        _max_day_where(col("is_finished")).alias("ready_day")
    )


def latest_marker_agg() -> Column:
    """Aggregate to the last written marker. Ties go to the later day, and nulls sort first."""
    return F.max(struct("written_at", "marker_day"))


def get_latest_writes(markers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the last written marker's day, flagging reruns that put it before the latest day."""
    return (
        markers.groupBy(*by, "marker_day")
        .agg(F.max("written_at").alias("written_at"))
        .groupBy(*by)
        .agg(
            latest_marker_agg()["marker_day"].alias("last_day"),
            F.max("written_at").alias("last_written_at"),
            F.max("marker_day").alias("newest_day"),
        )
        .withColumn("moved_back", is_true(col("last_day") < col("newest_day")))
    )


def last_written_day(
    markers: DataFrame, by: Sequence[str], run_date: date
) -> DataFrame:
    """Return the last written marker's day. No lookback applies, so ``run_date`` is unused."""
    return get_latest_writes(markers, by).select(
        *by, col("last_day").alias("ready_day")
    )
