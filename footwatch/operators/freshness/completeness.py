"""Daily completeness of hourly jobs, in a form that can be merged across batches of markers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_max,
    bit_count,
    bit_or,
    col,
    size,
    when,
)

from footwatch.functions.dates import HOURS, build_hourly_array, hour_mask
from footwatch.functions.measures import row_count, sum_columns
from footwatch.operators.freshness.rules import filter_hourly_markers

# State used only for merging: a bitmask of marked hours, and each hour's first write time.
MERGE_COLUMNS = {"marked_hours": "int", "first_writes": "array<timestamp_ntz>"}


def day_completeness(markers: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count hourly ``markers`` and ``hours_done`` per ``group_cols`` and day.

    ``is_ready`` is true only while there are exactly 24 markers. ``completed_at`` is when the last
    of the 24 hours was first marked, and null until then.
    """
    daily_stats = (
        filter_hourly_markers(markers)
        .groupBy(*group_cols, "marker_day")
        .agg(
            row_count("markers"),
            hour_mask(col("log_hour")).alias("marked_hours"),
            build_hourly_array("min(IF(log_hour = {hour}, written_at, NULL))").alias(
                "first_writes"
            ),
        )
    )
    return _add_completeness_columns(daily_stats)


def merge_day_completeness(
    partial_results: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge :func:`day_completeness` results from disjoint batches of markers."""
    daily_stats = partial_results.groupBy(*group_cols, "marker_day").agg(
        *sum_columns("markers"),
        bit_or("marked_hours").alias("marked_hours"),
        build_hourly_array("min(first_writes[{hour}])").alias("first_writes"),
    )
    return _add_completeness_columns(daily_stats)


def _add_completeness_columns(daily_stats: DataFrame) -> DataFrame:
    all_hours_written = size(array_compact("first_writes")) == len(HOURS)
    return daily_stats.withColumns(
        {
            "is_ready": col("markers") == len(HOURS),
            "hours_done": bit_count("marked_hours").cast("long"),
            "completed_at": when(all_hours_written, array_max("first_writes")),
        }
    )
