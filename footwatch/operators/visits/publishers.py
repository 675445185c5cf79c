"""Publisher contribution, overlap and anomaly detection for true visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    count,
    date_add,
    explode,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from footwatch.functions.measures import row_count, sum_or_zero
from footwatch.functions.series import DEFAULT_SPIKE_RULE, SpikeRule, daily_window
from footwatch.operators.dimensions import build_publisher_lookup
from footwatch.operators.joins import broadcast_if_small
from footwatch.operators.visits.true_visits import VISIT_KEY, count_true_visits
from footwatch.sources.folders import materialize


def count_visits_by_publisher_set(sightings: DataFrame) -> DataFrame:
    """Count true ``visits`` per country and sorted set of ``publishers`` that reported them.

    The size of each set is bounded by the size of the publisher dimension.
    """
    return (
        sightings.groupBy(*VISIT_KEY)
        .agg(sort_array(collect_set("publisher_id")).alias("publishers"))
        .groupBy("country", "publishers")
        .agg(row_count("visits"))
    )


def publisher_contribution(sightings: DataFrame, publishers: DataFrame) -> DataFrame:
    """Compute each publisher's total, exclusive and credited (evenly split) true visits."""
    visits = col("visits")
    publisher_count = size("publishers")
    return (
        count_visits_by_publisher_set(sightings)
        .withColumn("publisher_id", explode("publishers"))
        .join(build_publisher_lookup(publishers), "publisher_id")
        .groupBy("country", "publisher_id", "is_data_partner")
        .agg(
            F.sum(visits).alias("seen_visits"),
            sum_or_zero(when(publisher_count == 1, visits)).alias("sole_visits"),
            F.sum(visits / publisher_count).alias("credited_visits"),
        )
    )


def publisher_overlap(sightings: DataFrame) -> DataFrame:
    """Compute the Jaccard ``overlap`` of each pair of publishers that report the same true visits.

    Visits are aggregated by publisher set first, so individual visits are never exploded into pairs.
    Map-side partial aggregation then ensures that each task emits each pair only once.
    """
    remaining_publishers = F.slice("publishers", col("place") + 1, size("publishers"))
    pair_counts = materialize(
        count_visits_by_publisher_set(sightings)
        .select("*", posexplode("publishers").alias("place", "publisher_a"))
        .withColumn("publisher_b", explode(remaining_publishers))
        .groupBy("publisher_a", "publisher_b")
        .agg(F.sum("visits").alias("shared_visits"))
    )
    is_self_pair = col("publisher_a") == col("publisher_b")
    publisher_totals = pair_counts.filter(is_self_pair).select(
        "publisher_a", "shared_visits"
    )
    union_count = col("visits_a") + col("visits_b") - col("shared_visits")
    return (
        pair_counts.filter(~is_self_pair)
        .join(publisher_totals.toDF("publisher_a", "visits_a"), "publisher_a")
        .join(publisher_totals.toDF("publisher_b", "visits_b"), "publisher_b")
        .select("publisher_a", "publisher_b", "shared_visits", "visits_a", "visits_b")
        .withColumn("overlap", col("shared_visits") / union_count)
    )


def detect_publisher_dropouts(
    sightings: DataFrame,
    lookback_days: int = 7,
    min_baseline: int = 20,
    drop_factor: int = 2,
) -> DataFrame:
    """Find days when a publisher's sightings fall below its baseline divided by ``drop_factor``.

    Baselines below ``min_baseline`` are ignored. Unlike in spike detection, a day without rows
    counts as zero, provided that the country has data for that day.
    """
    series_keys = ["country", "publisher_id"]
    daily_counts = materialize(
        sightings.groupBy(*series_keys, "visit_day").agg(row_count("seen"))
    )
    baseline_window = daily_window(["country"], "visit_day").rangeBetween(
        -lookback_days, -1
    )
    country_days = (
        daily_counts.select("country", "visit_day")
        .distinct()
        .withColumn("baseline_days", count("visit_day").over(baseline_window))
    )
    is_current_day = col("ahead") == 0
    baseline_days = col("baseline_days")
    return (
        daily_counts.withColumn("ahead", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(*series_keys, date_add("visit_day", "ahead").alias("visit_day"))
        .agg(
            sum_or_zero(when(is_current_day, col("seen"))).alias("sightings"),
            sum_or_zero(when(~is_current_day, col("seen"))).alias("earlier"),
        )
        .join(country_days, ["country", "visit_day"])
        .filter(col("earlier") >= baseline_days * min_baseline)
        .filter(col("sightings") * drop_factor * baseline_days < col("earlier"))
        .withColumn("baseline", try_divide("earlier", baseline_days))
        .select(*series_keys, "visit_day", "sightings", "baseline")
    )


def place_visit_spikes(
    sightings: DataFrame, rule: SpikeRule = DEFAULT_SPIKE_RULE, min_visits: int = 20
) -> DataFrame:
    """Find days when a place's true visits spike, with the top publisher by visit count.

    Spikes are detected first, so publishers are only aggregated for the few affected place-days.
    """
    place_day_keys = ["country", "poi_hash", "visit_day"]
    spikes = materialize(
        count_true_visits(
            sightings.filter(col("poi_hash").isNotNull()), *place_day_keys
        )
        .withColumnRenamed("true_visit_total", "visits")
        .withColumns(rule.columns(["poi_hash", "country"], "visit_day", "visits"))
        .filter(col("is_spike") & (col("visits") >= min_visits))
        .select(*place_day_keys, "visits", "baseline")
    )
    # Bitwise NOT reverses the ID order, so ties resolve to the lowest publisher ID.
    sort_key = struct("seen", bitwise_not("publisher_id"))
    top_publishers = (
        sightings.join(broadcast_if_small(spikes), place_day_keys, "left_semi")
        .select(*VISIT_KEY, "publisher_id")
        .distinct()
        .groupBy(*place_day_keys, "publisher_id")
        .agg(row_count("seen"))
        .groupBy(*place_day_keys)
        .agg(
            max_by("publisher_id", sort_key).alias("top_publisher"),
            F.max("seen").alias("top_publisher_visits"),
        )
    )
    return spikes.join(top_publishers, place_day_keys)
