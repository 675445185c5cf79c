"""Streaming aggregations over the attribution feeds.

Each stream maintains a table of running totals and uses it to recompute the days that a micro-batch
affects, so results do not depend on row order or batch boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import StreamingQuery

from footwatch.functions.dates import DateSet
from footwatch.functions.measures import sum_columns
from footwatch.functions.series import DEFAULT_SPIKE_RULE, SpikeRule
from footwatch.operators.attribution.comparison import (
    build_comparison,
    aggregate_feed_pairs,
)
from footwatch.operators.attribution.feeds import (
    ADGROUP_DAY_KEYS,
    FEED_VISIT_COLUMNS,
    campaign_day_visits,
    union_eligible_feeds,
    filter_eligible_rows,
)
from footwatch.operators.attribution.trends import tenant_trend
from footwatch.operators.frames import distinct_days
from footwatch.sources.readers import Sources
from footwatch.sources.tables import Destination, TableLayout
from footwatch.streaming.sinks import merge_batch, start

_VISIT_COUNT_COLUMNS = dict.fromkeys(FEED_VISIT_COLUMNS, "bigint")
_CAMPAIGN_DAY_COLUMNS = {"campaign_id": "bigint", "visit_date": "date"}

LIVE_FEED_PAIRS = TableLayout(
    "live_feed_pairs",
    {
        **_CAMPAIGN_DAY_COLUMNS,
        "adgroup_id": "bigint",
        **_VISIT_COUNT_COLUMNS,
        "in_offline": "boolean",
    },
    day_column="visit_date",
)
LIVE_FEED_DEVIATION = TableLayout(
    "live_feed_deviation",
    {
        "visit_date": "date",
        "tenant_id": "bigint",
        **_VISIT_COUNT_COLUMNS,
        "deviation": "double",
    },
    day_column="visit_date",
)
LIVE_CAMPAIGN_VISITS = TableLayout(
    "live_campaign_visits",
    {**_CAMPAIGN_DAY_COLUMNS, "visits": "bigint"},
    day_column="visit_date",
)
SPIKE_ALERTS = TableLayout(
    "spike_alerts",
    {
        **_CAMPAIGN_DAY_COLUMNS,
        "visits": "bigint",
        "baseline": "double",
        "is_open": "boolean",
    },
    day_column="visit_date",
)


def start_feed_deviation_stream(
    offline_df: DataFrame,
    online_df: DataFrame,
    lookups: Sources,
    destination: Destination,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates each tenant's daily feed deviation in ``LIVE_FEED_DEVIATION``.

    Online rows are buffered in ``LIVE_FEED_PAIRS`` until a matching offline key arrives.
    The campaign dimension in ``lookups`` is reloaded for every batch.
    """
    pairs_table = destination.daily(LIVE_FEED_PAIRS)
    deviation_table = destination.daily(LIVE_FEED_DEVIATION)

    def combine_pairs(df: DataFrame) -> DataFrame:
        in_offline = bool_or("in_offline").alias("in_offline")
        return df.groupBy(*ADGROUP_DAY_KEYS).agg(
            *sum_columns(*FEED_VISIT_COLUMNS), in_offline
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = merge_batch(
            pairs_table,
            aggregate_feed_pairs(batch_df).drop("in_online"),
            batch_id,
            combine_pairs,
        )
        campaigns_df = lookups.reopened()["campaign_dim"]
        deviation_table.replace_days(
            tenant_trend(build_comparison(merged_df, campaigns_df, ["tenant_id"]))
        )

    return start(
        union_eligible_feeds(offline_df, online_df), pairs_table, process_batch, every
    )


def start_spike_alert_stream(
    online_df: DataFrame,
    destination: Destination,
    every: str | None = None,
    rule: SpikeRule = DEFAULT_SPIKE_RULE,
) -> StreamingQuery:
    """Start a stream that opens, updates and retracts campaign spike alerts in ``SPIKE_ALERTS``.

    Retracted alerts stay in the table with ``is_open`` set to false so consumers see the change.
    """
    totals_table = destination.daily(LIVE_CAMPAIGN_VISITS)
    alerts_table = destination.daily(SPIKE_ALERTS)
    key_cols = list(_CAMPAIGN_DAY_COLUMNS)

    def sum_visits(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(*sum_columns("visits"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = merge_batch(
            totals_table, campaign_day_visits(batch_df), batch_id, sum_visits
        )
        affected_days = _shift_days(
            distinct_days(merged_df, "visit_date"), range(rule.days + 1)
        )
        prior_alerts_df = alerts_table.read_days(affected_days).select(
            *key_cols, lit(True).alias("was_raised")
        )
        alerts_table.replace_days(
            totals_table.read_days(_shift_days(affected_days, range(-rule.days, 1)))
            .withColumns(rule.columns(["campaign_id"], "visit_date", "visits"))
            .filter(DateSet(affected_days).holds(col("visit_date")))
            .join(prior_alerts_df, key_cols, "left")
            .filter(col("is_spike") | col("was_raised"))
            .withColumnRenamed("is_spike", "is_open")
        )

    return start(
        filter_eligible_rows(online_df, "online"), totals_table, process_batch, every
    )


def read_open_alerts(destination: Destination) -> DataFrame:
    """Read the spike alerts that have not been retracted."""
    return destination.daily(SPIKE_ALERTS).read().filter("is_open").drop("is_open")


def _shift_days(days: Iterable[date], offsets: range) -> set[date]:
    """Return every date in ``days`` shifted by every offset, dropping out-of-range dates."""
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
