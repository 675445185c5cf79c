"""Per-device fraud scores, combined from several independent signals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    greatest,
    isnotnull,
    size,
    when,
)

from footwatch.functions.conditions import first_match
from footwatch.functions.measures import sum_columns, sum_or_zero
from footwatch.operators.fraud.clones import (
    trajectory_merge_aggs,
    find_replayed_device_days,
    trajectory_step_columns,
)
from footwatch.operators.fraud.devices import MAX_PLACES_PER_HOUR
from footwatch.operators.visits.true_visits import COUNTRIES
from footwatch.sources.folders import materialize

# Assumed probability, in percent, that a visit with each signal is fraudulent.
SIGNAL_WEIGHTS = {
    "replayed": 90,
    "roaming": 80,
    "sleepless": 60,
    "cross_border": 40,
    "stuffed": 30,
}
MAX_ACTIVE_HOURS = 18
MAX_PUBLISHERS_PER_ROW = 20


def compute_device_fraud_scores(
    visits: DataFrame, sightings: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Score every device in ``visits`` from 0 to 1 and estimate how many true visits it faked.

    A visit is one place in one hour. It is *replayed* if another device has the same trajectory
    that day, *roaming* if the hour has too many places, *sleepless* if the day has too many active
    hours, *cross_border* if the hour has multiple countries, and *stuffed* if a row lists too many
    publishers. Each day's signals combine as independent probabilities into ``visits_at_risk``.
    The score is ``visits_at_risk / (visits + 1)``; the smoothing discounts devices with few visits.
    Visits without a place are counted but excluded from trajectories. A device without true visits
    scores 0.
    """
    has_device = col("uid") != ""
    device_days = materialize(
        _aggregate_device_days(sightings.filter(has_device), countries)
    )
    visit_count = col("visits")
    placed_visits = col("placed_visits")
    signal_cols = [f"{name}_visits" for name in SIGNAL_WEIGHTS]
    weighted_signals = {
        name: col(f"{name}_visits") * weight for name, weight in SIGNAL_WEIGHTS.items()
    }
    prob_genuine = math.prod(
        1 - value / (100 * visit_count) for value in weighted_signals.values()
    )
    max_signal = greatest(*weighted_signals.values())
    top_signal = first_match(
        {name: value == max_signal for name, value in weighted_signals.items()}
    )
    device_totals = (
        device_days.join(
            find_replayed_device_days(device_days), ["uid", "visit_day"], "left"
        )
        .withColumn(
            "replayed_visits", when(isnotnull("first_uid"), placed_visits).otherwise(0)
        )
        .groupBy("uid")
        .agg(
            *sum_columns("visits", *signal_cols),
            F.sum(visit_count * (1 - prob_genuine)).alias("visits_at_risk"),
        )
    )
    return (
        visits.filter(has_device)
        .select("uid")
        .distinct()
        .join(device_totals, "uid", "left")
        .fillna(0)
        .withColumn("fraud_score", col("visits_at_risk") / (col("visits") + 1))
        .withColumn("top_signal", when(max_signal > 0, top_signal))
    )


def _aggregate_device_days(sightings: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Compute each device day's trajectory summary and visits per signal, except ``replayed``."""

    def sum_visits_if(
        condition: Column, alias: str, visits_col: str = "visits"
    ) -> Column:
        return sum_or_zero(when(condition, col(visits_col))).alias(alias)

    # Encode country sets as bitmasks. Each place and hour counts as one true visit per country.
    country_bit = first_match(
        {1 << i: col("country") == name for i, name in enumerate(countries)}
    )
    stuffed_country_bit = when(
        size("pub_id") > MAX_PUBLISHERS_PER_ROW, country_bit
    ).otherwise(0)
    has_place = col("poi_hash") != ""
    exceeds_active_hours = count("hour") > MAX_ACTIVE_HOURS
    return (
        sightings.groupBy("uid", "poi_hash", "visit_day", "hour")
        .agg(
            bit_or(country_bit).alias("countries"),
            bit_count(bit_or(country_bit)).alias("visits"),
            bit_count(bit_or(stuffed_country_bit)).alias("stuffed_visits"),
        )
        .withColumns(
            {
                name: when(has_place, expr)
                for name, expr in trajectory_step_columns().items()
            }
        )
        .groupBy("uid", "visit_day", "hour")
        .agg(
            *trajectory_merge_aggs(),
            *sum_columns("visits", "stuffed_visits"),
            sum_visits_if(has_place, "placed_visits"),
            (bit_count(bit_or("countries")) > 1).alias("crosses_border"),
        )
        .groupBy("uid", "visit_day")
        .agg(
            *trajectory_merge_aggs(),
            *sum_columns("visits", "stuffed_visits", "placed_visits"),
            sum_visits_if(
                col("steps") > MAX_PLACES_PER_HOUR, "roaming_visits", "placed_visits"
            ),
            sum_visits_if(col("crosses_border"), "cross_border_visits"),
            when(exceeds_active_hours, F.sum("visits"))
            .otherwise(0)
            .alias("sleepless_visits"),
        )
    )
