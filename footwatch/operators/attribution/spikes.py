"""Spike detection for attributed visits against a trailing baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number

from footwatch.functions.measures import to_wide_decimal
from footwatch.functions.series import DEFAULT_SPIKE_RULE, SpikeRule
from footwatch.operators.attribution.feeds import FEEDS, campaign_day_visits
from footwatch.operators.dimensions import build_campaign_lookup
from footwatch.operators.joins import join_lookup
from footwatch.sources.folders import materialize

_TENANT_DAY_KEYS = ("tenant_id", "visit_date")


def campaign_visit_spikes(
    comparison: DataFrame, rule: SpikeRule = DEFAULT_SPIKE_RULE
) -> DataFrame:
    """Return visits per feed, campaign and observed day, with a baseline and spike flag."""
    return (
        comparison.groupBy("campaign_id", "visit_date")
        .agg(*(F.sum(f"{feed}_visits").alias(feed) for feed in FEEDS))
        .unpivot(["campaign_id", "visit_date"], list(FEEDS), "feed", "visits")
        .filter(col("visits").isNotNull())
        .select("feed", "campaign_id", "visit_date", "visits")
        .withColumns(rule.columns(["campaign_id", "feed"], "visit_date", "visits"))
    )


def tenant_spike_drivers(
    eligible_visits: DataFrame,
    campaigns: DataFrame,
    rule: SpikeRule = DEFAULT_SPIKE_RULE,
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` campaigns by excess visits for each day on which a tenant spikes.

    A campaign's ``excess`` is its visits that day minus its mean over the tenant's baseline days.
    """
    tenant_lookup = build_campaign_lookup(
        campaigns.filter(col("tenant_id").isNotNull()), "tenant_id"
    )
    campaign_visits = (col("visits") * col("copies")).alias("campaign_visits")
    campaign_days = materialize(
        campaign_day_visits(eligible_visits)
        .join(tenant_lookup, "campaign_id")
        .select("tenant_id", "campaign_id", "visit_date", campaign_visits)
    )

    baseline_days = count(lit(1)).over(rule.days_before(["tenant_id"], "visit_date"))
    spikes = (
        campaign_days.groupBy(*_TENANT_DAY_KEYS)
        .agg(F.sum("campaign_visits").alias("tenant_visits"))
        .withColumns(rule.columns(["tenant_id"], "visit_date", "tenant_visits"))
        .withColumn("baseline_days", baseline_days)
        .filter("is_spike")
    )

    baseline_window = rule.days_before(["campaign_id", "tenant_id"], "visit_date")
    prior_visits = coalesce(F.sum("campaign_visits").over(baseline_window), lit(0))
    # Scale by the number of baseline days to avoid division when ranking.
    scaled_excess = to_wide_decimal(col("campaign_visits")) * col(
        "baseline_days"
    ) - col("earlier")
    rank_window = Window.partitionBy(*_TENANT_DAY_KEYS).orderBy(
        scaled_excess.desc(), "campaign_id"
    )
    return (
        join_lookup(
            campaign_days.withColumn("earlier", prior_visits), spikes, _TENANT_DAY_KEYS
        )
        .withColumn("driver_rank", row_number().over(rank_window))
        .filter(col("driver_rank") <= top_n)
        .select(
            "tenant_id",
            "visit_date",
            "driver_rank",
            "campaign_id",
            "tenant_visits",
            col("baseline").alias("tenant_baseline"),
            "campaign_visits",
            (scaled_excess.cast("double") / col("baseline_days")).alias("excess"),
        )
    )
