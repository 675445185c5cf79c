"""Root cause analysis for spikes in a campaign's reported visits.

A cause that can be measured in visits is scored by the share of the spike's excess it explains.
A cause that only coincides with the spike gets a fixed weight, scaled by how strongly it applies.
Duplicate campaign rows multiply every day's visits equally. This inflates a spike but cannot
create one, so it is ranked last with a score of 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    format_string,
    greatest,
    inline,
    least,
    lit,
    log,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
)

from footwatch.functions.measures import row_count, sum_columns, sum_or_zero
from footwatch.functions.series import DEFAULT_SPIKE_RULE, SpikeRule
from footwatch.operators.accounts.adoption import with_enablement_date
from footwatch.operators.attribution.comparison import (
    build_comparison,
    aggregate_feed_pairs,
)
from footwatch.operators.attribution.feeds import (
    ADGROUP_DAY_KEYS,
    FEEDS,
    with_publisher,
)
from footwatch.operators.attribution.spikes import campaign_visit_spikes
from footwatch.operators.delivery.monitor import filter_delivered
from footwatch.operators.freshness.rules import latest_logged_day
from footwatch.operators.freshness.status import READINESS_PROBES, get_probe_markers
from footwatch.operators.joins import join_lookup
from footwatch.sources.folders import materialize

# Maximum score for each cause that only coincides with a spike.
_LOGGED_RERUN_WEIGHT = 0.4
_OUTAGE_WEIGHT = 0.8
_ROLLOUT_WEIGHT = 0.6
_SCALING_WEIGHT = 0.15

# Rows normally arrive the next morning.
_ON_TIME_DAYS = 1

_SERIES_KEY = ["campaign_id", "feed"]
_SPIKE_KEY = [*_SERIES_KEY, "visit_date"]


def rank_spike_root_causes(
    counted_df: DataFrame,
    delivery_df: DataFrame,
    log_df: DataFrame,
    campaigns_df: DataFrame,
    accounts_df: DataFrame,
    publishers_df: DataFrame,
    rule: SpikeRule = DEFAULT_SPIKE_RULE,
    min_score: float = 0.1,
) -> DataFrame:
    """Return one ranked row per spike and cause scoring at least ``min_score``, with evidence.

    Spikes, including their visits and baselines, come from :func:`campaign_visit_spikes`. Evidence
    is computed from the underlying feed rows. A spike with no qualifying cause is reported as
    ``unexplained``.
    """
    pairs_df = materialize(aggregate_feed_pairs(counted_df).filter("in_offline"))
    flagged_df = campaign_visit_spikes(
        build_comparison(pairs_df, campaigns_df), rule
    ).filter("is_spike")
    reported_df = flagged_df.select(
        *_SPIKE_KEY, struct("visits", "baseline").alias("reported")
    )

    is_offline = col("feed") == "offline"
    matched_online_df = join_lookup(
        counted_df.filter(~is_offline), pairs_df, ADGROUP_DAY_KEYS, "left_semi"
    )
    day_stats_df = _compute_campaign_day_stats(
        counted_df.filter(is_offline).unionByName(matched_online_df), rule
    )
    spikes_df = reported_df.join(day_stats_df, _SPIKE_KEY)
    enriched_df = _join_campaign_accounts(
        with_publisher(spikes_df, publishers_df), campaigns_df, accounts_df, rule
    )
    evidence_df = join_lookup(
        enriched_df.join(
            _compute_delivery_growth(delivery_df, rule),
            ["campaign_id", "visit_date"],
            "left",
        ),
        _compute_feed_day_stats(counted_df, log_df, rule),
        ["feed", "visit_date"],
        "left",
    )
    cause_structs = (
        _build_cause_struct(cause, *cols)
        for cause, cols in _build_cause_columns(rule).items()
    )
    is_likely = col("score") >= min_score
    is_fallback = col("cause") == "unexplained"
    is_duplicate_campaign = (col("cause") == "repeated_lookup") & (col("copies") > 1)
    rank_window = Window.partitionBy(*_SPIKE_KEY).orderBy(
        is_duplicate_campaign, col("score").desc(), "cause"
    )
    return (
        evidence_df.select(
            *_SPIKE_KEY, "reported.*", "copies", inline(array(*cause_structs))
        )
        .withColumn("best", F.max("score").over(Window.partitionBy(*_SPIKE_KEY)))
        .filter(
            is_likely
            | (is_fallback & (col("best") < min_score))
            | is_duplicate_campaign
        )
        .withColumn("cause_rank", row_number().over(rank_window))
        .select(
            "feed",
            "campaign_id",
            "visit_date",
            "visits",
            "baseline",
            "cause_rank",
            "cause",
            "score",
            "evidence",
        )
    )


def _build_cause_columns(rule: SpikeRule) -> dict[str, tuple[Column, Column]]:
    """Map each cause to its score and evidence expressions over the enriched spike columns."""
    excess = col("excess")
    baseline = col("baseline")
    copies = col("copies")
    other_campaigns_growth = try_divide(
        col("feed_visits") - col("visits"), col("feed_baseline") - baseline
    )
    logged_rerun_score = when(col("markers") > 1, _LOGGED_RERUN_WEIGHT)
    publisher_status = when(col("publisher_id").isNull(), "unlisted").otherwise(
        "listed"
    )

    def score_growth(growth: Column) -> Column:
        return _clamp_score(baseline * (growth - 1) / excess)

    return {
        "rerun": (
            greatest(col("extra_repeated") / excess, logged_rerun_score),
            format_string(
                "%d visits in repeated rows, %d markers", "repeated", "markers"
            ),
        ),
        "late_load": (
            col("extra_late") / excess,
            format_string("%d visits arrived late", "late"),
        ),
        "publisher": (
            col("extra_leading") / excess,
            format_string(
                "%s publisher %s brought %d visits",
                publisher_status,
                "publisher_text",
                "leading",
            ),
        ),
        "delivery": (
            score_growth(col("delivery_growth")),
            format_string(
                "impressions were %.1f times their baseline", "delivery_growth"
            ),
        ),
        "feed_wide": (
            score_growth(other_campaigns_growth),
            format_string(
                "other campaigns were at %.1f times their baseline",
                other_campaigns_growth,
            ),
        ),
        "outage": (
            _OUTAGE_WEIGHT * try_divide("unmarked_days", "feed_days"),
            format_string(
                "%d baseline days were never marked finished", "unmarked_days"
            ),
        ),
        "repeated_lookup": (
            lit(0.0),
            format_string(
                "the campaign is listed %d times, which inflates every day", copies
            ),
        ),
        "rollout": (
            _ROLLOUT_WEIGHT * (1 - col("days_enabled") / rule.days),
            format_string("the account was enabled %d days before", "days_enabled"),
        ),
        "scaling": (
            _SCALING_WEIGHT * score_growth(col("credit_growth")),
            format_string(
                "a typical row was credited %.1f times its usual visits",
                "credit_growth",
            ),
        ),
        "unexplained": (lit(0.0), lit("no check accounts for the spike")),
    }


def _clamp_score(score: Column) -> Column:
    return least(greatest(score, lit(0.0)), lit(1.0))


def _build_cause_struct(cause: str, score: Column, evidence: Column) -> Column:
    fields = {"cause": lit(cause), "score": _clamp_score(score), "evidence": evidence}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _compute_campaign_day_stats(counted_df: DataFrame, rule: SpikeRule) -> DataFrame:
    """Aggregate visits per campaign, feed and day, comparing their breakdown with the baseline.

    Every day has a top publisher, which can dominate a small campaign. Only visits above the
    campaign's usual top-publisher share are therefore attributed to that day's top publisher.
    """
    is_late = datediff(to_date("loaded_at"), "visit_date") > _ON_TIME_DAYS
    visit, visits = col("visit"), col("visits")
    mean_log_credit = try_divide("log_credits", "credits")

    def trailing_avg(value: Column | str) -> Column:
        return avg(value).over(rule.days_before(_SERIES_KEY, "visit_date"))

    return (
        counted_df.filter(col("visit").isNotNull())
        .groupBy(*_SPIKE_KEY, "publisher_text", "adgroup_id", "lag_bucket_id", "visit")
        .agg(row_count("rows"), count_if(is_late).alias("late_rows"))
        .groupBy(*_SPIKE_KEY, "publisher_text")
        .agg(
            sum_or_zero(visit * col("rows")).alias("visits"),
            sum_or_zero(visit * (col("rows") - 1)).alias("repeated"),
            sum_or_zero(visit * col("late_rows")).alias("late"),
            F.sum(log(visit)).alias("log_credits"),
            count_if(visit > 0).alias("credits"),
        )
        .groupBy(*_SPIKE_KEY)
        .agg(
            *sum_columns("visits", "repeated", "late", "log_credits", "credits"),
            F.max(visits).alias("leading"),
            F.max(struct(visits, "publisher_text"))["publisher_text"].alias(
                "publisher_text"
            ),
        )
        .withColumns(
            {
                **rule.columns(_SERIES_KEY, "visit_date", "visits"),
                "extra_repeated": col("repeated") - trailing_avg("repeated"),
                "extra_late": col("late") - trailing_avg("late"),
                "extra_leading": col("leading")
                - visits * trailing_avg(try_divide("leading", visits)),
                "credit_growth": exp(mean_log_credit - trailing_avg(mean_log_credit)),
            }
        )
        .withColumn("excess", when(visits > col("baseline"), visits - col("baseline")))
    )


def _join_campaign_accounts(
    spikes_df: DataFrame,
    campaigns_df: DataFrame,
    accounts_df: DataFrame,
    rule: SpikeRule,
) -> DataFrame:
    """Inner-join spikes to campaigns, adding ``copies`` and the days since a recent enablement."""
    days_since_enabled = datediff("visit_date", "enabled_day")
    return (
        spikes_df.join(with_enablement_date(campaigns_df, accounts_df), "campaign_id")
        .groupBy(*spikes_df.columns)
        .agg(
            F.sum("copies").alias("copies"),
            F.min(
                when(days_since_enabled.between(0, rule.days - 1), days_since_enabled)
            ).alias("days_enabled"),
        )
    )


def _compute_delivery_growth(delivery_df: DataFrame, rule: SpikeRule) -> DataFrame:
    """Compute the ratio of each campaign's daily impressions to their baseline."""
    baseline = avg("impressions").over(rule.days_before(["campaign_id"], "visit_date"))
    return (
        filter_delivered(delivery_df)
        .groupBy("campaign_id", col("delivery_date").alias("visit_date"))
        .agg(F.sum("ad_impression").alias("impressions"))
        .withColumn("delivery_growth", col("impressions") / baseline)
    )


def _compute_feed_day_stats(
    counted_df: DataFrame, log_df: DataFrame, rule: SpikeRule
) -> DataFrame:
    """Compute each feed's daily visits, baseline, marker count and unmarked baseline days."""
    marker_counts_df = (
        get_probe_markers(
            log_df, {feed: READINESS_PROBES[feed] for feed in FEEDS}, latest_logged_day
        )
        .groupBy(col("component").alias("feed"), col("marker_day").alias("visit_date"))
        .agg(row_count("markers"))
    )
    baseline_window = rule.days_before(["feed"], "visit_date")
    return (
        counted_df.groupBy("feed", "visit_date")
        .agg(sum_or_zero("visit").alias("feed_visits"))
        .join(marker_counts_df, ["feed", "visit_date"], "left")
        .fillna({"markers": 0})
        .withColumns(
            {
                "feed_baseline": avg("feed_visits").over(baseline_window),
                "feed_days": count("markers").over(baseline_window),
                "unmarked_days": count_if(col("markers") == 0).over(baseline_window),
            }
        )
    )
