"""Fraud screening of true visits for device farms, roaming devices and unflagged staff."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, count_if, lit, when

from footwatch.functions.conditions import first_match
from footwatch.functions.dates import explode_hours, has_hour, hour_mask
from footwatch.functions.measures import row_count
from footwatch.operators.fraud.clones import find_cloned_device_clusters
from footwatch.operators.fraud.devices import (
    MAX_PLACES_PER_HOUR,
    SHIFT_HOURS,
    count_places_per_hour,
    find_unflagged_employees,
)
from footwatch.operators.joins import broadcast_if_small, join_lookup
from footwatch.operators.visits.reports import load_sightings
from footwatch.operators.visits.true_visits import COUNTRIES, VISIT_KEY
from footwatch.sources.folders import materialize
from footwatch.sources.readers import Sources
from footwatch.sources.tables import Destination

CLEARED = "cleared"
VERDICTS = ("cloned", "roaming", "staff", CLEARED)

_DEVICE_PLACE_DAY_KEY = ("uid", "poi_hash", "visit_day")


def classify_visits(
    sightings: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Label each true visit with the first matching ``verdict``. The checks run independently.

    All sightings must belong to ``countries``. They are aggregated once into hour bitmasks per
    device, place and day. Grouping on that key avoids skew from a busy device or place, and
    deduplicates the input for every check.
    """
    hour_by_country = {
        name: when(col("country") == name, col("hour")) for name in countries
    }
    masks = (hour_mask(hour).alias(name) for name, hour in hour_by_country.items())
    masks_df = materialize(sightings.groupBy(*_DEVICE_PLACE_DAY_KEY).agg(*masks))
    visits_df = _explode_hour_mask(
        masks_df.unpivot(_DEVICE_PLACE_DAY_KEY, list(countries), "country", "hours")
    )

    # The checks run across all countries. Only days with at least SHIFT_HOURS hours can indicate staff.
    combined_mask = reduce(Column.bitwiseOR, map(col, countries))
    hourly_df = _explode_hour_mask(masks_df.withColumn("hours", combined_mask))
    shifts_df = hourly_df.filter(bit_count("hours") >= SHIFT_HOURS)
    device_hours_df = count_places_per_hour(hourly_df, may_repeat=False)
    flagged_keys = {
        "cloned": find_cloned_device_clusters(hourly_df, may_repeat=False).select(
            "uid"
        ),
        "roaming": device_hours_df.filter(col("places") > MAX_PLACES_PER_HOUR).drop(
            "places"
        ),
        "staff": find_unflagged_employees(shifts_df).select("uid", "poi_hash"),
    }
    for verdict, keys_df in flagged_keys.items():
        flags_df = broadcast_if_small(
            materialize(keys_df).withColumn(verdict, lit(True))
        )
        visits_df = join_lookup(visits_df, flags_df, keys_df.columns, "left")
    verdict = first_match({name: col(name) for name in flagged_keys}, CLEARED)
    return visits_df.select(*VISIT_KEY, verdict.alias("verdict"))


def _explode_hour_mask(df: DataFrame) -> DataFrame:
    """Return one row for each ``hour`` set in the ``hours`` bitmask."""
    mask = col("hours")
    exploded_df = df.filter(mask != 0).withColumn("hour", explode_hours())
    return exploded_df.filter(has_hour(mask, col("hour")))


def screen_visits(sources: Sources, destination: Destination) -> DataFrame:
    """Write all true visits to ``store=cleared`` or ``store=quarantine``, partitioned by country and day.

    New rows can change the verdict on any earlier visit by the same device. Both partitions are
    therefore replaced atomically as one snapshot, so every visit is always in exactly one of them.
    """
    store_col = when(col("verdict") == CLEARED, CLEARED).otherwise("quarantine")
    classified_df = classify_visits(load_sightings(sources)).withColumn(
        "store", store_col
    )
    snapshot = destination.snapshot("screened_visits")
    return snapshot.replace(
        classified_df, folder_levels=("store", "country", "visit_day")
    )


def count_verdicts(screened_df: DataFrame) -> DataFrame:
    """Count true visits per country and day, in total and by verdict."""
    verdict_counts = (
        count_if(col("verdict") == name).alias(f"{name}_visits") for name in VERDICTS
    )
    return screened_df.groupBy("country", "visit_day").agg(
        row_count("true_visit_total"), *verdict_counts
    )
