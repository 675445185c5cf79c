"""Daily impressions for ad groups with visit tracking enabled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from footwatch.functions.measures import row_count
from footwatch.operators.dimensions import (
    build_budget_lookup,
    build_device_lookup,
    get_device_targeting_rules,
    get_tracked_adgroups,
)
from footwatch.operators.joins import join_lookup


def filter_delivered(delivery: DataFrame) -> DataFrame:
    """Keep dated delivery rows with positive impressions, dropping zero and negative corrections."""
    return delivery.filter(
        (col("ad_impression") > 0) & col("delivery_date").isNotNull()
    )


def _aggregate_impressions(delivery: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate impressions by ``group_cols`` so that duplicate rows never reach a join."""
    return (
        filter_delivered(delivery)
        .groupBy(*group_cols)
        .agg(F.sum("ad_impression").alias("impressions"))
    )


def monitored_impressions(
    delivery: DataFrame, adgroups: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum ``impressions`` by tracked ad group and ``group_cols``."""
    totals = _aggregate_impressions(delivery, *group_cols, "adgroup_id")
    tracked_totals = join_lookup(
        totals, get_tracked_adgroups(adgroups), "adgroup_id", "left_semi"
    )
    return tracked_totals.select(*totals.columns)


def daily_delivery(delivery: DataFrame, adgroups: DataFrame) -> DataFrame:
    """Return impressions per day, campaign and tracked ad group."""
    return monitored_impressions(delivery, adgroups, "delivery_date", "campaign_id")


def _join_adgroup_lookups(
    adgroups: DataFrame, budgets: DataFrame, devices: DataFrame
) -> DataFrame:
    """Left-join budgets and devices to tracked ad groups; ``copies`` is the fan-out factor."""
    min_copies = lit(1)
    return (
        get_tracked_adgroups(adgroups)
        .join(budgets, "adgroup_id", "left")
        .join(devices, "adgroup_id", "left")
        .withColumn(
            "copies",
            greatest("budget_rows", min_copies) * greatest("device_rows", min_copies),
        )
    )


def campaign_monitor(
    delivery: DataFrame, adgroups: DataFrame, budgets: DataFrame, targeting: DataFrame
) -> DataFrame:
    """Return daily impressions per tracked ad group, with its device type and budget.

    An ad group appears under each of its budgets and device rules, and duplicate lookup rows
    multiply its impressions. :func:`adgroup_fanout_audit` reports the affected ad groups.
    """
    daily_totals = _aggregate_impressions(
        delivery, "delivery_date", "campaign_id", "adgroup_id"
    )
    adgroup_lookup = _join_adgroup_lookups(
        adgroups, build_budget_lookup(budgets), build_device_lookup(targeting)
    )
    return join_lookup(daily_totals, adgroup_lookup, "adgroup_id").select(
        col("delivery_date").alias("date"),
        "campaign_id",
        "adgroup_id",
        "device_type",
        "total_budget",
        (col("impressions") * col("copies")).alias("impressions"),
    )


def adgroup_fanout_audit(
    delivery: DataFrame, adgroups: DataFrame, budgets: DataFrame, targeting: DataFrame
) -> DataFrame:
    """Report excess impressions per ad group caused by budget or device join fan-out."""
    adgroup_lookup = _join_adgroup_lookups(
        adgroups,
        budgets.groupBy("adgroup_id").agg(row_count("budget_rows")),
        get_device_targeting_rules(targeting)
        .groupBy("adgroup_id")
        .agg(row_count("device_rows")),
    )
    impressions = col("impressions")
    copies = col("copies")
    return (
        adgroup_lookup.filter(copies > 1)
        .fillna({"budget_rows": 0, "device_rows": 0})
        .join(_aggregate_impressions(delivery, "adgroup_id"), "adgroup_id")
        .withColumn("reported_impressions", impressions * copies)
        .withColumn("excess_impressions", impressions * (copies - 1))
        .drop("copies")
    )
