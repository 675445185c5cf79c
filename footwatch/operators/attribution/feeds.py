"""Eligibility filters and per-feed aggregations for the two attribution feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from footwatch.functions.conditions import is_true
from footwatch.functions.dates import is_valid_date, parse_date_prefix
from footwatch.functions.labels import PUBLISHER_CLASSES
from footwatch.functions.measures import row_count, sum_or_zero
from footwatch.operators.dimensions import build_publisher_lookup
from footwatch.operators.frames import union_by_name

# Each feed's exposure type for an ad impression, and the lag buckets excluded from attribution.
ELIGIBLE_EXPOSURE_TYPES = {"offline": "AD_IMPRESSION", "online": "IMPRESSION"}
EXCLUDED_LAG_BUCKETS = ("-1", "7", "8")

FEEDS = tuple(ELIGIBLE_EXPOSURE_TYPES)
FEED_VISIT_COLUMNS = tuple(f"{feed}_visits" for feed in FEEDS)
ADGROUP_DAY_KEYS = ("visit_date", "campaign_id", "adgroup_id")


def is_eligible(feed: str) -> Column:
    """Return a predicate for ``feed`` rows with an impression exposure and an accepted lag."""
    is_impression = col("exposure_type") == ELIGIBLE_EXPOSURE_TYPES[feed]
    return is_impression & ~col("lag_bucket_id").isin(*EXCLUDED_LAG_BUCKETS)


def filter_eligible_rows(df: DataFrame, feed: str) -> DataFrame:
    """Filter a batch or streaming feed to eligible rows with a valid date, tagged with ``feed``.

    ``visit_date`` is parsed to a date, and the raw publisher id is renamed to ``publisher_text``.
    """
    visit_date = col("visit_date")
    return (
        df.filter(is_eligible(feed) & is_valid_date(visit_date))
        .withColumns({"feed": lit(feed), "visit_date": parse_date_prefix(visit_date)})
        .withColumnRenamed("publisher_id", "publisher_text")
    )


def union_eligible_feeds(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Apply :func:`filter_eligible_rows` to both feeds and union the results."""
    return union_by_name(
        [
            filter_eligible_rows(offline, "offline"),
            filter_eligible_rows(online, "online"),
        ]
    )


def visits_for_feed(feed: str) -> Column:
    """Return an eligible row's visits if it comes from ``feed``, otherwise null."""
    return when(col("feed") == feed, col("visit"))


def feed_totals() -> list[Column]:
    """Return the ``offline_visits`` and ``online_visits`` sums of eligible rows, defaulting to 0."""
    return [
        sum_or_zero(visits_for_feed(feed)).alias(f"{feed}_visits") for feed in FEEDS
    ]


def with_publisher(eligible_df: DataFrame, publishers: DataFrame) -> DataFrame:
    """Add ``publisher_id`` and ``is_data_partner``, both null for an unknown publisher.

    The join key is a string, so ``007`` does not match publisher 7.
    """
    return eligible_df.join(
        build_publisher_lookup(publishers), "publisher_text", "left"
    )


def sum_by_publisher_class(visits: Column, prefix: str) -> list[Column]:
    """Return one sum of ``visits`` per publisher class, null for a class without values."""
    return [
        F.sum(when(col("is_data_partner") == code, visits)).alias(f"{prefix}_{name}")
        for name, code in PUBLISHER_CLASSES.items()
    ]


def attributed_visits(eligible_df: DataFrame, publishers: DataFrame) -> DataFrame:
    """Sum visits per feed, day, campaign and ad group, in total and by publisher class."""
    return (
        with_publisher(eligible_df, publishers)
        .groupBy("feed", *ADGROUP_DAY_KEYS)
        .agg(
            F.sum("visit").alias("visits"),
            *sum_by_publisher_class(col("visit"), "visit"),
        )
    )


def campaign_day_visits(eligible_df: DataFrame) -> DataFrame:
    """Sum eligible ``visits`` per campaign and day, including unknown campaigns."""
    return (
        eligible_df.filter(col("campaign_id").isNotNull())
        .groupBy("campaign_id", "visit_date")
        .agg(sum_or_zero("visit").alias("visits"))
    )


def exposure_lag_profile(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Profile all rows of each feed by exposure type and lag bucket, flagging eligible groups."""
    profile = union_by_name(
        df.groupBy(lit(feed).alias("feed"), "exposure_type", "lag_bucket_id")
        .agg(row_count(), sum_or_zero("visit").alias("visits"))
        .withColumn("is_counted", is_true(is_eligible(feed)))
        for feed, df in {"offline": offline, "online": online}.items()
    )
    feed_visits = F.sum("visits").over(Window.partitionBy("feed"))
    return profile.select(
        "feed",
        "exposure_type",
        "lag_bucket_id",
        "row_count",
        "visits",
        try_divide("visits", feed_visits).alias("visit_share"),
        "is_counted",
    )
