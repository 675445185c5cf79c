"""Adoption and impact metrics for the new attribution workflow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, try_divide, when

from footwatch.functions.dates import week_start
from footwatch.functions.measures import sum_columns, sum_or_zero
from footwatch.operators.attribution.feeds import FEEDS
from footwatch.operators.dimensions import build_campaign_lookup
from footwatch.operators.joins import join_lookup


def with_enablement_date(
    campaigns: DataFrame, accounts: DataFrame, *attributes: str
) -> DataFrame:
    """Build the campaign lookup with each account's ``enabled_day``, or null if it has none."""
    campaign_lookup = build_campaign_lookup(campaigns, "account_id", *attributes)
    return (
        join_lookup(campaign_lookup, accounts, "account_id", "left")
        .groupBy("campaign_id", *attributes, "enabled_day")
        .agg(*sum_columns("copies"))
    )


def _is_enabled() -> Column:
    return col("enabled_day") <= col("delivery_date")


def adoption_rate(
    delivery: DataFrame, campaigns: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the daily share of delivering campaigns whose account uses the new workflow.

    ``delivery`` is the tracked daily delivery and ``accounts`` holds each ``enabled_day``.
    """
    enablement_dates = (
        with_enablement_date(campaigns, accounts)
        .groupBy("campaign_id")
        .agg(F.min("enabled_day").alias("enabled_day"))
    )
    return (
        delivery.select("delivery_date", "campaign_id")
        .distinct()
        .join(enablement_dates, "campaign_id", "left")
        .groupBy("delivery_date")
        .agg(
            count("campaign_id").alias("campaigns"),
            count_if(_is_enabled()).alias("enabled_campaigns"),
        )
        .withColumn("adoption_rate", try_divide("enabled_campaigns", "campaigns"))
    )


def adoption_by_tenant(
    delivery: DataFrame, campaigns: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the new workflow's weekly share of impressions by tenant and business line."""
    campaign_lookup = with_enablement_date(
        campaigns, accounts, "tenant_id", "business_line"
    )
    impressions = col("impressions") * col("copies")
    return (
        delivery.groupBy("delivery_date", "campaign_id")
        .agg(*sum_columns("impressions"))
        .join(campaign_lookup, "campaign_id")
        .groupBy(
            week_start("delivery_date").alias("week_start"),
            "tenant_id",
            "business_line",
        )
        .agg(
            F.sum(impressions).alias("impressions"),
            sum_or_zero(when(_is_enabled(), impressions)).alias("enabled_impressions"),
        )
        .withColumn("enabled_share", try_divide("enabled_impressions", "impressions"))
    )


def enablement_impact(
    comparison: DataFrame, accounts: DataFrame, days: int = 14
) -> DataFrame:
    """Compare each account's visits per feed over the ``days`` before and after enablement.

    The ``enabled_day`` itself belongs to the after period.
    """
    day_offset = datediff("visit_date", "enabled_day")
    periods = {"before": day_offset < 0, "after": day_offset >= 0}
    visit_sums = [
        sum_or_zero(when(in_period, col(f"{feed}_visits"))).alias(f"{feed}_{period}")
        for period, in_period in periods.items()
        for feed in FEEDS
    ]
    ratios = {
        f"ratio_{period}": try_divide(f"offline_{period}", f"online_{period}")
        for period in periods
    }
    return (
        join_lookup(comparison, accounts, "account_id")
        .filter(day_offset.between(-days, days - 1))
        .groupBy("account_id", "enabled_day")
        .agg(*visit_sums)
        .withColumns(ratios)
    )
