"""Sessionization of sightings into stays: a device's consecutive hours at one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    col,
    lit,
    shiftleft,
    when,
)

from footwatch.functions.dates import (
    HOURS,
    explode_hours,
    has_hour,
    hour_mask,
    to_epoch_hour,
)
from footwatch.functions.measures import row_count, sum_columns
from footwatch.operators.frames import union_by_name
from footwatch.operators.visits.true_visits import filter_identified_rows
from footwatch.sources.folders import materialize

_DEVICE_PLACE_KEY = ("uid", "poi_hash", "country")


def summarise_visit_stays(sightings: DataFrame) -> DataFrame:
    """Count stays per country, start day and duration, with the extra visits from hourly counting.

    Runs are first found within each day. Only the few that start or end at midnight can span days,
    so only those keep their device and place keys for merging. The rest are aggregated immediately.
    """
    end_hour = col("first_hour") + col("stay_hours")
    at_day_boundary = (col("first_hour") == 0) | (end_hour == len(HOURS))
    runs = materialize(
        _find_intraday_runs(filter_identified_rows(sightings))
        .withColumns(
            {name: when(at_day_boundary, col(name)) for name in ("uid", "poi_hash")}
        )
        .groupBy(*_DEVICE_PLACE_KEY, "visit_day", "first_hour", "stay_hours")
        .agg(row_count("stays"))
    )
    may_span_days = col("uid").isNotNull()
    merged_runs = _merge_adjacent_runs(runs.filter(may_span_days)).withColumn(
        "stays", lit(1)
    )
    return (
        union_by_name([runs.filter(~may_span_days), merged_runs])
        .groupBy("country", col("visit_day").alias("start_day"), "stay_hours")
        .agg(*sum_columns("stays"))
        .withColumn("extra_visits", col("stays") * (col("stay_hours") - 1))
    )


def _find_intraday_runs(sightings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive hours within a day, using a bitmask of the hours."""
    hours_mask = col("hours")
    run_start_bits = hours_mask.bitwiseAND(bitwise_not(shiftleft(hours_mask, 1)))
    shifted_mask = call_function("shiftright", hours_mask, col("first_hour"))
    # Adding 1 flips exactly the trailing 1 bits (the run) and the 0 bit that terminates them.
    run_length = bit_count(shifted_mask.bitwiseXOR(shifted_mask + 1)) - 1
    return (
        sightings.groupBy(*_DEVICE_PLACE_KEY, "visit_day")
        .agg(hour_mask(col("hour")).alias("hours"))
        .withColumn("first_hour", explode_hours())
        .filter(has_hour(run_start_bits, col("first_hour")))
        .select(
            *_DEVICE_PLACE_KEY,
            "visit_day",
            "first_hour",
            run_length.cast("long").alias("stay_hours"),
        )
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge runs where one starts as the previous one ends."""
    start_hour = to_epoch_hour(col("visit_day"), col("first_hour"))
    cumulative_hours = F.sum("stay_hours").over(
        Window.partitionBy(*_DEVICE_PLACE_KEY).orderBy(start_hour)
    )
    # Gaps and islands: a run's end hour minus the cumulative stay hours is constant until a gap.
    return (
        runs.withColumn("hours_away", start_hour + col("stay_hours") - cumulative_hours)
        .groupBy(*_DEVICE_PLACE_KEY, "hours_away")
        .agg(
            F.min("visit_day").alias("visit_day"),
            F.sum("stay_hours").alias("stay_hours"),
        )
    )
