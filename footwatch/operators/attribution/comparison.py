"""Compare and reconcile the offline and online attribution feeds.

The feeds are unioned and aggregated together rather than aggregated separately and joined. This
needs only one shuffle, and partial aggregation reduces skew from hot campaign keys before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, percentile_approx, when

from footwatch.functions.conditions import first_match
from footwatch.functions.dates import week_start
from footwatch.functions.labels import PUBLISHER_CLASSES
from footwatch.functions.measures import (
    relative_deviation,
    row_count,
    sum_columns,
    sum_columns_or_zero,
)
from footwatch.operators.attribution.feeds import (
    ADGROUP_DAY_KEYS,
    FEED_VISIT_COLUMNS,
    FEEDS,
    sum_by_publisher_class,
    feed_totals,
    visits_for_feed,
    with_publisher,
)
from footwatch.operators.dimensions import build_campaign_lookup
from footwatch.operators.joins import join_lookup

_TENANT_ACCOUNT_COLUMNS = ("tenant_id", "tenant_name", "account_id", "account_name")


def feed_deviation() -> Column:
    """Return the relative ``deviation`` of ``offline_visits`` from ``online_visits``."""
    return relative_deviation(col("offline_visits"), col("online_visits")).alias(
        "deviation"
    )


def feed_presence() -> list[Column]:
    """Return the ``in_offline`` and ``in_online`` aggregate expressions over eligible rows."""
    return [bool_or(col("feed") == feed).alias(f"in_{feed}") for feed in FEEDS]


def aggregate_feed_pairs(eligible_df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate both feeds' visits and any extra ``measures`` by day, campaign and ad group.

    Null keys never match, so rows without a campaign and online rows without an ad group
    cannot appear in the comparison and are filtered out before the shuffle.
    """
    can_match = col("adgroup_id").isNotNull() | (col("feed") == "offline")
    visit_sums = [
        F.sum(visits_for_feed(feed)).alias(f"{feed}_visits") for feed in FEEDS
    ]
    return (
        eligible_df.filter(col("campaign_id").isNotNull() & can_match)
        .groupBy(*ADGROUP_DAY_KEYS)
        .agg(*visit_sums, *feed_presence(), *measures)
    )


def build_comparison(
    feed_pairs: DataFrame,
    campaigns: DataFrame,
    attributes: Sequence[str] = (),
    measures: Sequence[str] = FEED_VISIT_COLUMNS,
) -> DataFrame:
    """Build the comparison from :func:`aggregate_feed_pairs`, adding campaign ``attributes``.

    Acts as a left join from the offline feed, so online-only keys are dropped. Unknown campaigns
    are dropped too. A campaign with duplicate rows is counted once per row.
    """
    campaign_lookup = build_campaign_lookup(campaigns, *attributes)
    scaled_measures = [(col(name) * col("copies")).alias(name) for name in measures]
    joined_df = join_lookup(
        feed_pairs.filter("in_offline"), campaign_lookup, "campaign_id"
    )
    return joined_df.select(*ADGROUP_DAY_KEYS, *attributes, *scaled_measures)


def visits_comparison(
    eligible_df: DataFrame, publishers: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Build the full feed comparison by publisher class, with tenant, account and business line."""
    class_sums = [
        expr
        for feed in FEEDS
        for expr in sum_by_publisher_class(visits_for_feed(feed), f"{feed}_visit")
    ]
    feed_pairs = aggregate_feed_pairs(
        with_publisher(eligible_df, publishers), *class_sums
    )
    suffixes = ["visits", *(f"visit_{name}" for name in PUBLISHER_CLASSES)]
    measures = [f"{feed}_{suffix}" for feed in FEEDS for suffix in suffixes]
    return build_comparison(
        feed_pairs, campaigns, (*_TENANT_ACCOUNT_COLUMNS, "business_line"), measures
    ).select(
        "visit_date",
        *_TENANT_ACCOUNT_COLUMNS,
        "campaign_id",
        "adgroup_id",
        "business_line",
        *measures,
    )


def feed_reconciliation(eligible_df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Reconcile daily eligible visits by outcome: equal, different, one feed only or unknown.

    Unlike the comparison, no rows are dropped or fanned out, so each day sums to the feed totals.
    """
    has_null_id = col("campaign_id").isNull() | col("adgroup_id").isNull()
    unpairable_in = when(has_null_id, col("feed")).alias("unpairable_in")
    key_totals = eligible_df.groupBy(*ADGROUP_DAY_KEYS, unpairable_in).agg(
        *feed_totals(), *feed_presence()
    )
    outcome = first_match(
        {
            "unknown_campaign": col("copies").isNull(),
            "offline_only": ~col("in_online"),
            "online_only": ~col("in_offline"),
            "equal": col("offline_visits") == col("online_visits"),
        },
        otherwise="different",
    )
    return (
        join_lookup(key_totals, build_campaign_lookup(campaigns), "campaign_id", "left")
        .groupBy("visit_date", outcome.alias("outcome"))
        .agg(row_count("key_count"), *sum_columns(*FEED_VISIT_COLUMNS))
    )


def publisher_feed_gap(eligible_df: DataFrame, publishers: DataFrame) -> DataFrame:
    """Compare both feeds' visits by week and publisher. Unknown publishers form one null group."""
    weekly_totals = eligible_df.groupBy(
        week_start("visit_date").alias("week_start"), "publisher_text"
    ).agg(*feed_totals())
    return (
        with_publisher(weekly_totals, publishers)
        .groupBy("week_start", "publisher_id", "is_data_partner")
        .agg(*sum_columns_or_zero(*FEED_VISIT_COLUMNS))
        .select("*", feed_deviation())
    )


def deviation_quantiles(eligible_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute daily 5th, 50th and 95th percentiles of deviation for ad groups in both feeds.

    The quantiles come from mergeable sketches whose rank error is at most ``1 / accuracy``.
    """
    matched_df = aggregate_feed_pairs(eligible_df).filter(
        col("in_offline") & (col("online_visits") > 0)
    )
    deviation = relative_deviation(
        coalesce("offline_visits", lit(0)), col("online_visits")
    )
    levels = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = percentile_approx(deviation, list(levels.values()), accuracy)
    return matched_df.groupBy("visit_date").agg(
        row_count("key_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(levels)),
    )
