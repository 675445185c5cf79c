"""Streaming version of the campaign monitor, updated without waiting for a day to be ready."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footwatch.functions.measures import sum_columns
from footwatch.plans.recipes import CAMPAIGN_MONITOR
from footwatch.sources.readers import Sources
from footwatch.sources.tables import Destination
from footwatch.streaming.sinks import merge_batch, start

LIVE_CAMPAIGN_MONITOR = replace(CAMPAIGN_MONITOR.layout, name="live_campaign_monitor")


def start_delivery_stream(
    delivery_df: DataFrame,
    lookups: Sources,
    destination: Destination,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that merges each micro-batch of ad delivery into ``LIVE_CAMPAIGN_MONITOR``.

    The ad group tables in ``lookups`` are reloaded for every batch to pick up new ad groups.
    """
    table = destination.daily(LIVE_CAMPAIGN_MONITOR)
    group_keys = [name for name in table.layout.columns if name != "impressions"]

    def sum_impressions(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(*sum_columns("impressions"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = CAMPAIGN_MONITOR.compute(
            batch_df, *lookups.reopened().tables(*CAMPAIGN_MONITOR.lookups)
        )
        merge_batch(table, updates_df, batch_id, sum_impressions)

    return start(delivery_df, table, process_batch, every)
