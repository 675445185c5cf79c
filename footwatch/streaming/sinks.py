"""Exactly-once upserts from micro-batches into daily tables.

Rows can arrive weeks late and must still be counted, so running totals are kept in the table rather
than in a state store that could never evict a key. Each batch rewrites only the affected days.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, nullcontext
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footwatch.operators.frames import distinct_days
from footwatch.session import default_settings
from footwatch.sources.folders import Folder
from footwatch.sources.schemas import build_cast_exprs, to_ddl
from footwatch.sources.tables import DailyTable

_STREAM_SETTINGS = {
    # None of these operators emit output in a no-data micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Allow AQE to coalesce a small cached batch into a few partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def merge_batch(
    table: DailyTable,
    updates_df: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame],
    days: Collection[date] | None = None,
) -> DataFrame:
    """Upsert a micro-batch's partial results and return the merged rows for the affected days.

    ``combine`` receives the union of the updates and the existing rows for those days, and reduces
    it to one row per key. If all affected ``days`` are known, pass them in. ``updates_df`` is then
    read at most once and is not cached.

    The merged rows are staged with a batch ID marker before the table is modified. This makes the
    upsert idempotent: a batch replayed after a crash republishes the staged rows instead of being
    counted twice.
    """
    columns = table.layout.columns
    staging_path = f"{table.path}/_stream/staged"
    staging_dir = Folder(table.spark, staging_path)
    batch_marker = f"_batch_{batch_id}"
    with cached(updates_df) if days is None else nullcontext():
        if days is None:
            # Read even on a replay: stateful operators only commit once their output is consumed.
            days = distinct_days(updates_df, table.layout.day_column)
        if not staging_dir.find(batch_marker):
            merged_df = combine(table.read_days(days).unionByName(updates_df))
            merged_df.selectExpr(*build_cast_exprs(columns)).write.parquet(
                staging_path, "overwrite"
            )
            staging_dir.mark(batch_marker)
    staged_df = table.spark.read.schema(to_ddl(columns)).parquet(staging_path)
    table.replace_days(staged_df)
    return staged_df


def start(
    stream_df: DataFrame,
    table: DailyTable,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that maintains ``table``, checkpointing under the table's directory.

    ``every`` is a trigger interval such as ``"5 minutes"``. If it is None, the query processes all
    available files and stops. Restarting it resumes from the checkpoint.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with default_settings(table.spark, _STREAM_SETTINGS):
        return writer.start(checkpointLocation=f"{table.path}/_stream/progress")
