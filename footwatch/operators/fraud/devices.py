"""Detection of individual devices with implausible behaviour.

Aggregation runs in stages on keys that include the hour or the place. This limits skew: even the
id shared by all opted-out devices reaches the final stage as a few partially aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_if, max_by, shiftleft, when

from footwatch.functions.dates import hour_mask, to_epoch_hour, format_date_hour
from footwatch.functions.measures import row_count
from footwatch.operators.visits.true_visits import filter_identified_rows

# The most places reachable on foot in one hour, and the hours at one place that count as a shift.
MAX_PLACES_PER_HOUR = 5
SHIFT_HOURS = 4


def find_unflagged_employees(
    sightings: DataFrame, shift_hours: int = SHIFT_HOURS, min_long_days: int = 3
) -> DataFrame:
    """Find devices not flagged as employees that repeatedly spend a work shift at one place."""
    return (
        filter_identified_rows(sightings)
        .groupBy("uid", "poi_hash", "visit_day")
        .agg(bit_count(hour_mask(col("hour"))).alias("hours"))
        .groupBy("uid", "poi_hash")
        .agg(
            count_if(col("hours") >= shift_hours).alias("long_days"),
            row_count("seen_days"),
            F.sum("hours").alias("seen_hours"),
            F.min("visit_day").alias("first_day"),
            F.max("visit_day").alias("last_day"),
        )
        .filter(col("long_days") >= min_long_days)
    )


def deduplicate_steps(sightings: DataFrame, *, may_repeat: bool = True) -> DataFrame:
    """Return one row per identified device, place, day and hour.

    Pass ``may_repeat=False`` to avoid a shuffle when the input is already unique on these keys.
    """
    steps = filter_identified_rows(sightings).select(
        "uid", "poi_hash", "visit_day", "hour"
    )
    return steps.distinct() if may_repeat else steps


def count_places_per_hour(
    sightings: DataFrame, *, may_repeat: bool = True
) -> DataFrame:
    """Count distinct ``places`` per device, day and hour."""
    steps = deduplicate_steps(sightings, may_repeat=may_repeat)
    return steps.groupBy("uid", "visit_day", "hour").agg(row_count("places"))


def find_roaming_devices(
    sightings: DataFrame, max_places: int = MAX_PLACES_PER_HOUR
) -> DataFrame:
    """Find devices seen at more than ``max_places`` places in one hour, with their visit counts."""
    places = col("places")
    is_suspect = places > max_places
    # Pack the ordering (most places, then earliest hour) into one key; epoch hours are below 2^27.
    sort_key = shiftleft(places, 28) - to_epoch_hour(col("visit_day"), col("hour"))
    peak_hour = format_date_hour(
        max_by("visit_day", sort_key), max_by("hour", sort_key)
    )
    return (
        count_places_per_hour(sightings)
        .groupBy("uid")
        .agg(
            count_if(is_suspect).alias("suspect_hours"),
            F.sum(when(is_suspect, places)).alias("suspect_visits"),
            F.sum(places).alias("all_visits"),
            F.max(places).alias("peak_places"),
            peak_hour.alias("peak_hour"),
        )
        .filter(col("suspect_hours") > 0)
    )
