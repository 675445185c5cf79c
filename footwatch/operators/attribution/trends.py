"""Dashboard views of the feed comparison.

Each view accepts the stored ``visits_comparison`` table or any DataFrame with the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, row_number, unix_date

from footwatch.functions.conditions import first_match
from footwatch.functions.dates import week_start
from footwatch.functions.measures import (
    to_wide_decimal,
    row_count,
    sum_columns,
    sum_columns_or_zero,
)
from footwatch.functions.series import consecutive_run_id
from footwatch.operators.attribution.comparison import feed_deviation
from footwatch.operators.attribution.feeds import FEED_VISIT_COLUMNS


def _visit_difference() -> Column:
    return (col("offline_visits") - col("online_visits")).alias("difference")


def visit_trend(comparison: DataFrame) -> DataFrame:
    """Return daily visits for both feeds, with their difference and deviation."""
    daily_totals = comparison.groupBy("visit_date").agg(
        *sum_columns(*FEED_VISIT_COLUMNS)
    )
    return daily_totals.select("*", _visit_difference(), feed_deviation())


def tenant_trend(comparison: DataFrame) -> DataFrame:
    """Return daily visits per tenant for both feeds, with their deviation."""
    daily_totals = comparison.groupBy("visit_date", "tenant_id").agg(
        *sum_columns(*FEED_VISIT_COLUMNS)
    )
    return daily_totals.select("*", feed_deviation())


def visit_breakdown(comparison: DataFrame) -> DataFrame:
    """Roll up visits by tenant and campaign; ``level`` distinguishes subtotals from null ids."""
    level = first_match(
        {"total": grouping("tenant_id") == 1, "tenant": grouping("campaign_id") == 1},
        otherwise="campaign",
    )
    return (
        comparison.rollup("tenant_id", "campaign_id")
        .agg(level.alias("level"), *sum_columns(*FEED_VISIT_COLUMNS))
        .select(
            "level",
            "tenant_id",
            "campaign_id",
            *FEED_VISIT_COLUMNS,
            _visit_difference(),
            feed_deviation(),
        )
    )


def top_campaign_deviations(comparison: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` campaigns per week and tenant by absolute difference between feeds.

    Spark also applies the rank limit before the shuffle, so a large tenant does not cause skew.
    """
    rank_window = Window.partitionBy("week_start", "tenant_id").orderBy(
        F.abs("difference").desc(), "campaign_id"
    )
    return (
        comparison.groupBy(
            week_start("visit_date").alias("week_start"), "tenant_id", "campaign_id"
        )
        .agg(*sum_columns_or_zero(*FEED_VISIT_COLUMNS))
        .select("*", _visit_difference())
        .filter(col("difference") != 0)
        .withColumn("gap_rank", row_number().over(rank_window))
        .filter(col("gap_rank") <= top_n)
        .select(
            "week_start",
            "tenant_id",
            "gap_rank",
            "campaign_id",
            *FEED_VISIT_COLUMNS,
            "difference",
        )
    )


def deviation_streaks(
    comparison: DataFrame, tolerance_percent: int = 20, min_days: int = 3
) -> DataFrame:
    """Find streaks of days on which a campaign's feeds exceed the tolerance in one direction."""
    offline = to_wide_decimal(col("offline_visits"))
    online = to_wide_decimal(col("online_visits"))
    direction = first_match(
        {
            "above": offline * 100 > online * (100 + tolerance_percent),
            "below": offline * 100 < online * (100 - tolerance_percent),
        }
    )
    streak_keys = ["campaign_id", "direction"]
    return (
        comparison.groupBy("campaign_id", "visit_date")
        .agg(*sum_columns_or_zero(*FEED_VISIT_COLUMNS))
        .withColumn("direction", direction)
        .filter((col("online_visits") > 0) & col("direction").isNotNull())
        .withColumn("run", consecutive_run_id(streak_keys, unix_date("visit_date")))
        .groupBy(*streak_keys, "run")
        .agg(
            F.min("visit_date").alias("first_day"),
            F.max("visit_date").alias("last_day"),
            row_count("streak_days"),
            *sum_columns(*FEED_VISIT_COLUMNS),
        )
        .filter(col("streak_days") >= min_days)
        .select(
            "campaign_id",
            "first_day",
            "last_day",
            "direction",
            "streak_days",
            *FEED_VISIT_COLUMNS,
        )
    )
