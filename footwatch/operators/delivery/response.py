"""Comparison of ad delivery with attributed visits, by ad group and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, unix_date

from footwatch.functions.dates import DateSet, week_start
from footwatch.functions.measures import row_count, sum_columns, sum_columns_or_zero
from footwatch.functions.series import daily_window, consecutive_run_id
from footwatch.operators.attribution.feeds import FEED_VISIT_COLUMNS, FEEDS, feed_totals
from footwatch.operators.delivery.monitor import filter_delivered, monitored_impressions
from footwatch.operators.dimensions import resolve_adgroup_device_type
from footwatch.operators.frames import distinct_days, union_by_name

_ADGROUP_DAY_KEYS = ["adgroup_id", "visit_date"]


def daily_monitored_impressions(delivery: DataFrame, adgroups: DataFrame) -> DataFrame:
    """Return daily impressions per tracked ad group, keyed by ``visit_date`` to match the feeds."""
    impressions = monitored_impressions(delivery, adgroups, "delivery_date")
    return impressions.withColumnRenamed("delivery_date", "visit_date")


def compute_visit_rate_by_device(
    daily_impressions: DataFrame, eligible_visits: DataFrame, targeting: DataFrame
) -> DataFrame:
    """Compute visits per thousand impressions by week and device type.

    Only the ad group days in :func:`daily_monitored_impressions` are included.
    """
    daily_visits = eligible_visits.groupBy(*_ADGROUP_DAY_KEYS).agg(*feed_totals())
    rate_columns = {
        f"{feed}_rate": col(f"{feed}_visits") * 1000.0 / col("impressions")
        for feed in FEEDS
    }
    return (
        daily_impressions.join(daily_visits, _ADGROUP_DAY_KEYS, "left")
        .join(resolve_adgroup_device_type(targeting), "adgroup_id", "left")
        .groupBy(week_start("visit_date").alias("week_start"), "device_type")
        .agg(*sum_columns_or_zero("impressions", *FEED_VISIT_COLUMNS))
        .withColumns(rate_columns)
    )


def find_visits_without_delivery(
    eligible_visits: DataFrame, delivery: DataFrame, max_idle_days: int = 14
) -> DataFrame:
    """Find visits whose ad group has no delivery that day or in the prior ``max_idle_days`` days.

    Visit and delivery days are unioned and the latest delivery date is forward-filled per ad
    group. This avoids a range join between each visit day and every earlier delivery day.
    """
    delivery_days = filter_delivered(delivery).select(
        "adgroup_id", "delivery_date", col("delivery_date").alias("visit_date")
    )
    cumulative_window = daily_window(["adgroup_id"], "visit_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        union_by_name(
            [eligible_visits.select(*_ADGROUP_DAY_KEYS, "feed", "visit"), delivery_days]
        )
        .filter(col("adgroup_id").isNotNull())
        .groupBy(*_ADGROUP_DAY_KEYS)
        .agg(*feed_totals(), F.max("delivery_date").alias("delivery_date"))
        .withColumn(
            "last_delivery_date", F.max("delivery_date").over(cumulative_window)
        )
        .withColumnsRenamed(dict(zip(FEED_VISIT_COLUMNS, FEEDS)))
        .unpivot(
            [*_ADGROUP_DAY_KEYS, "last_delivery_date"], list(FEEDS), "feed", "visits"
        )
        .select("feed", "visit_date", "adgroup_id", "visits", "last_delivery_date")
        .withColumn("idle_days", datediff("visit_date", "last_delivery_date"))
        .filter(col("visits") > 0)
        .filter(col("idle_days").isNull() | (col("idle_days") > max_idle_days))
    )


def find_delivery_without_visits(
    daily_impressions: DataFrame, eligible_visits: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find streaks of days in :func:`daily_monitored_impressions` with no match in either feed.

    A day with no feed data at all is inconclusive for any one ad group, so it ends a streak.
    """
    feed_dates = DateSet(distinct_days(eligible_visits, "visit_date"))
    return (
        daily_impressions.filter(feed_dates.holds(col("visit_date")))
        .join(
            eligible_visits.select(*_ADGROUP_DAY_KEYS).distinct(),
            _ADGROUP_DAY_KEYS,
            "left_anti",
        )
        .withColumn("run", consecutive_run_id(["adgroup_id"], unix_date("visit_date")))
        .groupBy("adgroup_id", "run")
        .agg(
            F.min("visit_date").alias("first_day"),
            F.max("visit_date").alias("last_day"),
            row_count("silent_days"),
            *sum_columns("impressions"),
        )
        .filter(col("silent_days") >= min_days)
        .drop("run")
    )
