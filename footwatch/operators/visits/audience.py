"""Approximate audience metrics from mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    spark_partition_id,
    when,
)

from footwatch.functions.conditions import first_match
from footwatch.functions.dates import week_start
from footwatch.functions.labels import PUBLISHER_CLASSES
from footwatch.functions.measures import row_count
from footwatch.functions.series import daily_window
from footwatch.operators.frames import union_by_name
from footwatch.operators.visits.true_visits import filter_identified_rows
from footwatch.sources.tables import TableLayout

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch of this size has an error below 0.05% of all occurrences.
_MAX_ITEMS_TRACKED = 6000
# Per-partition sketches are pre-merged into this many groups, so no single task merges them all.
_NUM_MERGE_GROUPS = 256

DEVICE_SKETCHES = TableLayout(
    "device_sketches",
    {"country": "string", "visit_day": "date", "devices": "binary"},
    day_column="visit_day",
)


def _hll_sketch(device_id: Column | str) -> Column:
    return hll_sketch_agg(device_id, _HLL_LG_CONFIG_K)


def estimate_unique_visitors(sightings: DataFrame) -> DataFrame:
    """Estimate distinct devices per place and week, with rollups per week and country.

    Only the place-level sketches are built from rows; the rollups are unions of those sketches.
    """
    group_keys = ["country", "week_start", "poi_hash"]
    level = first_match(
        {"country": grouping("week_start") == 1, "week": grouping("poi_hash") == 1},
        otherwise="place",
    )
    device_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        filter_identified_rows(sightings)
        .groupBy("poi_hash", "country", week_start("visit_day").alias("week_start"))
        .agg(_hll_sketch("uid").alias("sketch"))
        .groupingSets(
            [group_keys, group_keys[:2], group_keys[:1]], *reversed(group_keys)
        )
        .agg(level.alias("level"), device_count.alias("devices"))
        .select("level", *group_keys, "devices")
    )


def build_daily_device_sketches(sightings: DataFrame) -> DataFrame:
    """Build one HLL sketch of device IDs per country and day for the ``DEVICE_SKETCHES`` table."""
    sightings_with_uid = sightings.filter(col("uid") != "")
    return sightings_with_uid.groupBy("country", "visit_day").agg(
        _hll_sketch("uid").alias("devices")
    )


def estimate_rolling_reach(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 31)
) -> DataFrame:
    """Estimate distinct devices over trailing windows, using only the daily sketches."""

    def estimate_reach(days: int) -> Column:
        trailing_window = daily_window(["country"], "visit_day").rangeBetween(
            1 - days, 0
        )
        merged_sketch = hll_union_agg("devices").over(trailing_window)
        return hll_sketch_estimate(merged_sketch).alias(f"devices_{days}d")

    return sketches.select("country", "visit_day", *map(estimate_reach, window_days))


def estimate_class_audience_overlap(sightings: DataFrame) -> DataFrame:
    """Estimate weekly distinct devices per publisher class, plus their union and intersection."""
    publisher_class = col("is_data_partner")
    sketches = [
        _hll_sketch(when(publisher_class == code, col("uid"))).alias(name)
        for name, code in PUBLISHER_CLASSES.items()
    ]
    ap_count = hll_sketch_estimate("ap")
    dp_count = hll_sketch_estimate("dp")
    # Clamp the union estimate to its valid range so that the intersection is never negative.
    union_count = least(
        greatest(hll_sketch_estimate(hll_union("ap", "dp")), ap_count, dp_count),
        ap_count + dp_count,
    )
    return (
        sightings.filter(
            (col("uid") != "") & publisher_class.isin(*PUBLISHER_CLASSES.values())
        )
        .groupBy("country", week_start("visit_day").alias("week_start"))
        .agg(*sketches)
        .select(
            "country",
            "week_start",
            ap_count.alias("ap_devices"),
            dp_count.alias("dp_devices"),
            union_count.alias("either_devices"),
            (ap_count + dp_count - union_count).alias("both_devices"),
        )
    )


def find_heavy_hitters(visits: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find devices, places and publishers estimated at ``min_share`` or more of the raw feed.

    The default reports every value with a share of at least 0.5% and none below 0.4%.
    """
    items_by_kind = {
        "device": visits.select("uid"),
        "place": visits.select("poi_hash"),
        "publisher": visits.select(explode(col("pub_id").cast("array<string>"))),
    }
    occurrences = union_by_name(
        df.toDF("item").dropna().withColumn("kind", lit(kind))
        for kind, df in items_by_kind.items()
    )
    max_items = lit(_MAX_ITEMS_TRACKED)
    partial_sketch = call_function("approx_top_k_accumulate", col("item"), max_items)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_items)
    return (
        occurrences.withColumn("merge_group", spark_partition_id() % _NUM_MERGE_GROUPS)
        .groupBy("kind", "merge_group")
        .agg(partial_sketch.alias("sketch"), row_count("total"))
        .groupBy("kind")
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(
            "*",
            inline(call_function("approx_top_k_estimate", col("sketch"), max_items)),
        )
        .filter(col("count") >= col("total") * min_share)
        .select("kind", "item", col("count").alias("occurrences"))
    )
