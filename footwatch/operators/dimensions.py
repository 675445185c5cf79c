"""Lookups built from the dimension tables.

Duplicate dimension rows fan out the facts joined to them. The lookups store each distinct row once
with its row count, which preserves the effect on totals without the join emitting duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from footwatch.functions.labels import business_label, device_type
from footwatch.functions.measures import row_count
from footwatch.operators.joins import choose_join_hint

# Column values an ad group must match for its delivery to be monitored.
TRACKED_ADGROUP_FILTERS = {
    "adgroup_type": "DISPLAY",
    "adgroup_status": "ACTIVE",
    "del": 0,
    "enable_store_visitation": 1,
}
# The target_type of device targeting rules.
DEVICE_TARGET_TYPE = 6


def build_publisher_lookup(publishers: DataFrame) -> DataFrame:
    """Return each publisher's data partner flag, numeric id and the string id the feeds use."""
    publisher_text = col("publisher_id").cast("string").alias("publisher_text")
    apply_join_hint = choose_join_hint(publishers.select("publisher_id"))
    return apply_join_hint(
        publishers.select("publisher_id", publisher_text, "is_data_partner")
    )


def decode_business_line(campaigns: DataFrame) -> DataFrame:
    """Replace each campaign's ``business_line`` code with its label."""
    label = business_label(col("business_line"), col("business_type"))
    return campaigns.withColumn("business_line", label)


def build_campaign_lookup(campaigns: DataFrame, *attributes: str) -> DataFrame:
    """Return each campaign's distinct ``attributes``, with their row count in ``copies``."""
    if "business_line" in attributes:
        campaigns = decode_business_line(campaigns)
    return campaigns.groupBy("campaign_id", *attributes).agg(row_count("copies"))


def get_tracked_adgroups(adgroups: DataFrame) -> DataFrame:
    """Return the ids of active display ad groups with visit tracking enabled."""
    for column, value in TRACKED_ADGROUP_FILTERS.items():
        adgroups = adgroups.filter(col(column) == value)
    return adgroups.select("adgroup_id")


def build_budget_lookup(budgets: DataFrame) -> DataFrame:
    """Return each ad group's distinct budgets, with their row count in ``budget_rows``."""
    return budgets.groupBy("adgroup_id", "total_budget").agg(row_count("budget_rows"))


def get_device_targeting_rules(targeting: DataFrame) -> DataFrame:
    """Return the ad group and ``device_type`` of every device targeting rule."""
    return targeting.filter(col("target_type") == DEVICE_TARGET_TYPE).select(
        "adgroup_id", device_type(col("target_constraints")).alias("device_type")
    )


def build_device_lookup(targeting: DataFrame) -> DataFrame:
    """Return each ad group's distinct device types, with their row count in ``device_rows``."""
    rules = get_device_targeting_rules(targeting)
    return rules.groupBy("adgroup_id", "device_type").agg(row_count("device_rows"))


def resolve_adgroup_device_type(targeting: DataFrame) -> DataFrame:
    """Return one ``device_type`` per ad group: its only non-null type, or ``mixed`` if several."""
    min_type = F.min("device_type")
    max_type = F.max("device_type")
    resolved_type = when(min_type != max_type, "mixed").otherwise(min_type)
    return (
        get_device_targeting_rules(targeting)
        .groupBy("adgroup_id")
        .agg(resolved_type.alias("device_type"))
    )
