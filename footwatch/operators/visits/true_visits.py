"""True visits: valid sightings deduplicated by device, place and local hour.

Visits are the largest table. Each operator scans it once for all hours and countries and shuffles
on the full visit key. This avoids skew from hot places or devices and lets partial aggregation
remove duplicates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    grouping,
    lit,
    posexplode_outer,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from footwatch.functions.conditions import is_false_or_null, first_match
from footwatch.functions.dates import (
    hour_of_day,
    format_date_hour,
    is_valid_hour,
    parse_date_prefix,
)
from footwatch.functions.labels import PUBLISHER_CLASSES
from footwatch.functions.measures import row_count, sum_or_zero, sum_columns_or_zero
from footwatch.operators.attribution.feeds import FEED_VISIT_COLUMNS, FEEDS, feed_totals
from footwatch.operators.dimensions import build_publisher_lookup
from footwatch.operators.frames import union_by_name

# The monitored countries, and the proximity mode that means "not matched to the place".
COUNTRIES = ("us", "ca")
NO_PROXIMITY = "NA"

# Deduplication key for true visits. A null device or place is treated as a regular key value.
VISIT_KEY = ("uid", "poi_hash", "visit_day", "hour", "country")
VISIT_COUNT_COLUMNS = (
    "true_visit_total",
    *(f"true_visit_{name}" for name in PUBLISHER_CLASSES),
)


def get_shopper_filters() -> dict[str, Column]:
    """Return the ordered filters that a row must pass, keyed by rejection reason."""
    return {
        "employee": col("is_employee") == 0,
        "closed": col("is_open") == 1,
        "proximity": col("proximity_mode") != NO_PROXIMITY,
    }


def parse_visit_hours(
    visits: DataFrame, countries: Sequence[str] | None = COUNTRIES
) -> DataFrame:
    """Keep rows in ``countries`` (None for all) with a valid hour; add ``visit_day`` and ``hour``."""
    if countries is not None:
        visits = visits.filter(col("country").isin(*countries))
    hour_local = col("hour_local")
    return visits.filter(is_valid_hour(hour_local)).withColumns(
        {"visit_day": parse_date_prefix(hour_local), "hour": hour_of_day(hour_local)}
    )


def filter_shopper_rows(
    visits: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Apply all filters from :func:`get_shopper_filters`, then :func:`parse_visit_hours`."""
    for condition in get_shopper_filters().values():
        visits = visits.filter(condition)
    return parse_visit_hours(visits, countries)


def explode_known_publishers(df: DataFrame, publishers: DataFrame) -> DataFrame:
    """Explode ``pub_id``, keeping only the IDs that exist in the publisher dimension."""
    exploded = df.withColumn("publisher_id", explode("pub_id"))
    return exploded.join(build_publisher_lookup(publishers), "publisher_id")


def get_valid_sightings(
    visits: DataFrame, publishers: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Return one row per valid visit row and known publisher. Supports streaming DataFrames."""
    return explode_known_publishers(filter_shopper_rows(visits, countries), publishers)


def filter_identified_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose device and place IDs are neither null nor empty."""
    return df.filter((col("uid") != "") & (col("poi_hash") != ""))


def count_true_visits(sightings: DataFrame, *group_by: str) -> DataFrame:
    """Count true visits per group, in total and per publisher class. Classes can overlap."""
    class_flags = [
        bool_or(col("is_data_partner") == code).alias(name)
        for name, code in PUBLISHER_CLASSES.items()
    ]
    class_counts = [
        count_if(name).alias(f"true_visit_{name}") for name in PUBLISHER_CLASSES
    ]
    distinct_visits = sightings.groupBy(*VISIT_KEY).agg(*class_flags)
    return distinct_visits.groupBy(*group_by).agg(
        row_count("true_visit_total"), *class_counts
    )


def count_true_visits_hourly(sightings: DataFrame) -> DataFrame:
    """Count true visits per country and local hour."""
    hour_local = format_date_hour(col("visit_day"), col("hour")).alias("hour_local")
    counts = count_true_visits(sightings, "country", "visit_day", "hour")
    return counts.select("country", hour_local, *VISIT_COUNT_COLUMNS)


def true_visits_daily(sightings: DataFrame) -> DataFrame:
    """Count true visits per country and day. Visits are hourly, so a two-hour stay counts twice."""
    counts = count_true_visits(sightings, "country", "visit_day")
    return counts.withColumnRenamed("visit_day", "date")


def count_true_visit_totals(sightings: DataFrame) -> DataFrame:
    """Return ``true_visit_total`` per country and ``visit_day``, without the per-class counts."""
    counts = count_true_visits(sightings, "country", "visit_day")
    return counts.select("country", "visit_day", "true_visit_total")


def build_visit_filter_funnel(
    visits: DataFrame, publishers: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Count raw rows, rejected rows, duplicates and true visits per country and day.

    A rejected row is counted under the first filter it fails.
    """
    day_keys = ["country", "visit_day"]
    filters = get_shopper_filters()
    failed_filter = first_match(
        {name: is_false_or_null(condition) for name, condition in filters.items()}
    )
    passes_filters = col("failed").isNull()
    is_known_publisher = col("publisher_text").isNotNull()
    exploded_pub_ids = posexplode_outer(when(passes_filters, col("pub_id")))
    exploded = (
        parse_visit_hours(visits, countries)
        .withColumn("failed", failed_filter)
        .select(
            *VISIT_KEY,
            "failed",
            "pub_id",
            when(passes_filters, xxhash64("pub_id")).alias("list"),
        )
        .select(
            *VISIT_KEY,
            "failed",
            "list",
            exploded_pub_ids.alias("place", "publisher_id"),
        )
        .join(build_publisher_lookup(publishers), "publisher_id", "left")
    )

    # Grouping sets give two aggregations in one scan and one shuffle: by visit key, to count true
    # visits, and by publisher list, which alone determines whether a row has a known publisher.
    grouped = exploded.groupingSets(
        [VISIT_KEY, [*day_keys, "failed", "list"]], *VISIT_KEY, "failed", "list"
    ).agg(
        (grouping("list") == 1).alias("is_visit"),
        count_if(zeroifnull("place") == 0).alias("rows"),
        bool_or(is_known_publisher).alias("listed"),
    )
    rejection_reason = coalesce("failed", when(~col("listed"), "publisher"))
    true_visit_count = count_if(col("is_visit") & col("listed"))

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(~col("is_visit") & condition, col("rows")))

    return grouped.groupBy(*day_keys).agg(
        count_rows_where(lit(True)).alias("raw_rows"),
        *(
            count_rows_where(rejection_reason == name).alias(f"{name}_rows")
            for name in (*filters, "publisher")
        ),
        (count_rows_where(rejection_reason.isNull()) - true_visit_count).alias(
            "duplicate_rows"
        ),
        true_visit_count.alias("true_visits"),
    )


def attributed_to_true_ratio(
    sightings: DataFrame, eligible_visits: DataFrame
) -> DataFrame:
    """Compute the daily ratio of attributed visits to all true visits for each feed.

    The ratio distinguishes a change in attribution from a change in overall traffic.
    """
    observed = count_true_visits(sightings, "visit_day").select(
        col("visit_day").alias("visit_date"),
        col("true_visit_total").alias("true_visits"),
    )
    attributed = eligible_visits.groupBy("visit_date").agg(*feed_totals())
    ratios = {
        f"{feed}_ratio": try_divide(f"{feed}_visits", "true_visits") for feed in FEEDS
    }
    return (
        union_by_name([observed, attributed])
        .groupBy("visit_date")
        .agg(*sum_columns_or_zero("true_visits", *FEED_VISIT_COLUMNS))
        .withColumns(ratios)
    )
