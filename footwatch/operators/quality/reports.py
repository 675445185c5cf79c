"""Data quality reports for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footwatch.operators.attribution.feeds import filter_eligible_rows
from footwatch.operators.quality import coverage, keys
from footwatch.sources.readers import Location, Sources

_LATE_ARRIVAL_TABLES = ("visits", "online_visits", "offline_visits", "ad_delivery")


def _load_tables(
    spark: SparkSession, location: Location, *names: str
) -> dict[str, DataFrame]:
    return dict(zip(names, Sources(spark, location).tables(*names)))


def source_high_water_marks(spark: SparkSession, location: Location) -> DataFrame:
    """Report each fact table's first and last day and the number of missing days in between."""
    return coverage.compute_high_water_marks(
        _load_tables(spark, location, *_LATE_ARRIVAL_TABLES, "final_visits")
    )


def late_arrival_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Profile each source's load delay, showing what a load without a lookback window misses."""
    return coverage.late_arrival_profile(
        _load_tables(spark, location, *_LATE_ARRIVAL_TABLES)
    )


def orphan_key_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Count null or orphaned campaign, ad group and publisher IDs in the fact tables."""
    dimensions = ("campaign_dim", "adgroup_dim", "publisher_dim")
    return keys.orphan_key_audit(
        _load_tables(spark, location, *_LATE_ARRIVAL_TABLES, *dimensions)
    )


def campaign_conflict_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Report duplicate campaigns and the visits that the feed comparison overcounts for them."""
    sources = Sources(spark, location)
    eligible_offline_visits = filter_eligible_rows(sources["offline_visits"], "offline")
    return keys.campaign_conflict_audit(
        sources["campaign_dim"], eligible_offline_visits
    )
