"""Point-in-time component status as of the end of each past day.

Rather than replaying the markers for every run date, each rule aggregates them by day and derives
the run dates on which each day qualifies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from footwatch.functions.dates import HOURS
from footwatch.functions.measures import row_count, sum_columns
from footwatch.operators.frames import union_by_name
from footwatch.operators.freshness import rules
from footwatch.operators.freshness.status import (
    COMPONENT_PROBES,
    ProbeMap,
    FreshnessRule,
    get_probe_markers,
)
from footwatch.sources.folders import materialize

_COMPONENT_DAY_KEY = ("component", "marker_day")


def build_component_status_history(
    marker_log: DataFrame, probes: ProbeMap = COMPONENT_PROBES
) -> DataFrame:
    """Return each component's latest day and lag for every date on which a marker was written."""
    written_markers = marker_log.filter(col("written_at").isNotNull())
    run_dates = materialize(
        written_markers.select(to_date("written_at").alias("run_date")).distinct()
    )

    def get_rule_markers(rule: FreshnessRule) -> DataFrame:
        markers = get_probe_markers(written_markers, probes, rule)
        return markers.withColumn("written_on", to_date("written_at"))

    date_spine = run_dates.withColumn("component", explode(lit(list(probes))))
    last_run_date = run_dates.agg(F.max("run_date")).scalar()
    status_dfs = [
        date_spine.withColumn("is_run_date", lit(True)),
        _get_complete_days(get_rule_markers(rules.latest_complete_day)),
        _get_quorum_days(get_rule_markers(rules.latest_quorum_day), last_run_date),
        _get_latest_markers(get_rule_markers(rules.last_written_day)),
    ]
    latest_marker = F.max("last_marker").over(
        Window.partitionBy("component").orderBy("run_date")
    )
    return (
        union_by_name(status_dfs)
        .groupBy("run_date", "component")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("is_run_date", "marker_day", "last_marker")
            )
        )
        .filter("is_run_date")
        .withColumn("latest_day", coalesce("marker_day", latest_marker["marker_day"]))
        .select("run_date", "component", "latest_day")
        .withColumn("lag_days", datediff("run_date", "latest_day"))
    )


def _lookback_expiry_date(date_col: str) -> Column:
    """Return the last run date on which ``date_col`` is still within the lookback window."""
    return date_add(date_col, rules.LOOKBACK_DAYS - 1)


def _get_latest_markers(markers: DataFrame) -> DataFrame:
    """Return the last marker written for each component and run date that has one."""
    by_run_date = markers.groupBy("component", col("written_on").alias("run_date"))
    return by_run_date.agg(rules.latest_marker_agg().alias("last_marker"))


def _get_complete_days(markers: DataFrame) -> DataFrame:
    """Return the run dates on which a day has exactly 24 markers written in the lookback window."""
    lookback_run_dates = sequence("written_on", _lookback_expiry_date("written_on"))
    return (
        rules.filter_hourly_markers(markers)
        .groupBy(*_COMPONENT_DAY_KEY, "written_on")
        .agg(row_count("markers"))
        .withColumn("run_date", explode(lookback_run_dates))
        .groupBy(*_COMPONENT_DAY_KEY, "run_date")
        .agg(*sum_columns("markers"))
        .filter(col("markers") == len(HOURS))
        .drop("markers")
    )


def _get_quorum_days(markers: DataFrame, last_run_date: Column) -> DataFrame:
    """Return the run dates on which a day in the lookback window has exactly 24 hours at quorum."""
    hour_keys = [*_COMPONENT_DAY_KEY, "log_hour"]
    cumulative_markers = F.sum("markers").over(
        Window.partitionBy(*hour_keys).orderBy("written_on")
    )
    reaches_quorum = (cumulative_markers >= rules.QUORUM) & (
        cumulative_markers - col("markers") < rules.QUORUM
    )
    write_date_window = Window.partitionBy(*_COMPONENT_DAY_KEY).orderBy("written_on")

    def first_write_date(condition: Column) -> Column:
        return F.min(when(condition, col("written_on")))

    completed_on = first_write_date(col("hours") == len(HOURS))
    # A quorum on a 25th, out-of-range hour invalidates a previously complete day.
    invalidated_on = first_write_date(col("hours") > len(HOURS))
    valid_until = least(
        date_sub("spoiled_on", 1), _lookback_expiry_date("marker_day"), last_run_date
    )
    return (
        rules.filter_hourly_markers(markers)
        .groupBy(*hour_keys, "written_on")
        .agg(row_count("markers"))
        .withColumn("reaches_quorum", reaches_quorum)
        .filter("reaches_quorum")
        .withColumn("hours", count(lit(1)).over(write_date_window))
        .groupBy(*_COMPONENT_DAY_KEY)
        .agg(completed_on.alias("since"), invalidated_on.alias("spoiled_on"))
        .withColumn("until", valid_until)
        .filter(col("since") <= col("until"))
        .select(
            *_COMPONENT_DAY_KEY, explode(sequence("since", "until")).alias("run_date")
        )
    )
