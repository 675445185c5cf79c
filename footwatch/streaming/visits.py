"""Streaming jobs that update hourly true visits and daily device sketches as visit files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    hll_union_agg,
    isnotnull,
    lit,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from footwatch.functions.dates import to_epoch_hour, epoch_hour_to_timestamp
from footwatch.functions.labels import PUBLISHER_CLASSES
from footwatch.functions.measures import sum_columns
from footwatch.operators.frames import distinct_days, union_by_name
from footwatch.operators.joins import broadcast_if_small, join_lookup
from footwatch.operators.visits.audience import (
    DEVICE_SKETCHES,
    build_daily_device_sketches,
)
from footwatch.operators.visits.true_visits import (
    VISIT_COUNT_COLUMNS,
    explode_known_publishers,
    filter_shopper_rows,
    get_valid_sightings,
)
from footwatch.sources.folders import materialize
from footwatch.sources.readers import Sources
from footwatch.sources.schemas import SCHEMAS
from footwatch.sources.tables import DailyTable, Destination, TableLayout
from footwatch.streaming.sinks import cached, merge_batch, start

_HOUR_COLUMNS = {"country": "string", "visit_day": "date", "hour_local": "string"}
_VISIT_COLUMNS = {**_HOUR_COLUMNS, "uid": "string", "poi_hash": "string"}
_COUNT_COLUMNS = dict.fromkeys(VISIT_COUNT_COLUMNS, "bigint")


def _build_batch_layout(
    name: str, columns: dict[str, str], day_column: str
) -> TableLayout:
    """Build a table layout partitioned by day and batch ID.

    This makes replays idempotent, but creates too many partitions to register in the catalog.
    """
    columns = {**columns, "batch_id": "bigint"}
    return TableLayout(name, columns, day_column, below=("batch_id",), cataloged=False)


LIVE_TRUE_VISITS = TableLayout(
    "live_true_visits", {**_HOUR_COLUMNS, **_COUNT_COLUMNS}, day_column="visit_day"
)
# Deduplication state: a count column is 1 if that batch added the visit to that count.
COUNTED_VISITS = _build_batch_layout(
    "counted_visits", {**_VISIT_COLUMNS, **_COUNT_COLUMNS}, "visit_day"
)
LATE_VISITS = _build_batch_layout(
    "late_visits", {**SCHEMAS["visits"].columns, "load_date": "date"}, "load_date"
)


def start_true_visits_stream(
    visits: DataFrame,
    sources: Sources,
    destination: Destination,
    trigger_interval: str | None = None,
    max_delay_hours: int = 72,
) -> StreamingQuery:
    """Start a stream that merges deduplicated visit counts into ``LIVE_TRUE_VISITS``.

    Valid rows loaded more than ``max_delay_hours`` after their hour began go to ``LATE_VISITS``.
    Lateness depends only on the row, and deduplication uses a table rather than watermarked state,
    so files may arrive in any order. The publisher dimension is reloaded for each batch.
    """
    counts_table, counted_visits_table, late_visits_table = map(
        destination.daily, (LIVE_TRUE_VISITS, COUNTED_VISITS, LATE_VISITS)
    )
    late_cutoff = epoch_hour_to_timestamp(
        to_epoch_hour(col("visit_day"), col("hour")) + max_delay_hours
    )
    is_late = col("loaded_at") > late_cutoff

    def sum_hourly_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*_HOUR_COLUMNS).agg(*sum_columns(*VISIT_COUNT_COLUMNS))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        publishers = sources.reopened()["publisher_dim"]
        partition_columns = {
            "load_date": to_date("loaded_at"),
            "batch_id": lit(batch_id),
        }
        with cached(batch_df):
            # Populate the cache in one pass. Otherwise the two scans in _filter_known_publishers
            # would race, each reading the source files.
            late_df = materialize(batch_df.filter(is_late))
            late_visits_table.replace_days(
                _filter_known_publishers(late_df, publishers).withColumns(
                    partition_columns
                )
            )
            on_time_df = batch_df.filter(~is_late)
            counted_df = _read_affected_hours(counted_visits_table, on_time_df).filter(
                col("batch_id") < batch_id
            )
            increments_df = materialize(
                _compute_count_increments(
                    explode_known_publishers(on_time_df, publishers), counted_df
                )
            )
        affected_days = counted_visits_table.replace_days(
            increments_df.withColumn("batch_id", lit(batch_id))
        )
        merge_batch(
            counts_table,
            increments_df.select(*_HOUR_COLUMNS, *_COUNT_COLUMNS),
            batch_id,
            sum_hourly_counts,
            affected_days,
        )

    return start(
        filter_shopper_rows(visits), counts_table, process_batch, trigger_interval
    )


def start_device_sketch_stream(
    visits: DataFrame,
    sources: Sources,
    destination: Destination,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that merges daily HLL sketches into ``DEVICE_SKETCHES``, including late rows."""
    table = destination.daily(DEVICE_SKETCHES)

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        merged_sketch = hll_union_agg("devices").alias("devices")
        return sketches.groupBy("country", "visit_day").agg(merged_sketch)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sightings = get_valid_sightings(batch_df, sources.reopened()["publisher_dim"])
        merge_batch(
            table, build_daily_device_sketches(sightings), batch_id, merge_sketches
        )

    return start(visits, table, process_batch, trigger_interval)


def _read_affected_hours(table: DailyTable, df: DataFrame) -> DataFrame:
    """Return the stored rows for the hours in ``df``, reading only the matching day partitions."""
    affected_hours = materialize(df.select(*_HOUR_COLUMNS).distinct())
    stored_df = table.read_days(distinct_days(affected_hours, "visit_day"))
    return stored_df.join(
        broadcast_if_small(affected_hours), list(_HOUR_COLUMNS), "left_semi"
    )


def _compute_count_increments(sightings: DataFrame, counted_df: DataFrame) -> DataFrame:
    """Return the visits that are new to at least one count, with a 1 in each such count column."""
    class_conditions = (
        col("is_data_partner") == code for code in PUBLISHER_CLASSES.values()
    )
    increment_columns = [
        ((count_if(condition) > 0) & (count_if(col(name) == 1) == 0))
        .cast("long")
        .alias(name)
        for name, condition in zip(
            VISIT_COUNT_COLUMNS, [isnotnull("publisher_id"), *class_conditions]
        )
    ]
    visits = (
        union_by_name([sightings, counted_df])
        .groupBy(*_VISIT_COLUMNS)
        .agg(*increment_columns)
    )
    return visits.filter(greatest(*VISIT_COUNT_COLUMNS) == 1)


def _filter_known_publishers(df: DataFrame, publishers: DataFrame) -> DataFrame:
    """Keep rows with a known publisher. Each distinct ``pub_id`` array is looked up once."""
    matched_df = explode_known_publishers(df.select("pub_id").distinct(), publishers)
    return join_lookup(
        df, matched_df.select("pub_id").distinct(), "pub_id", "left_semi"
    )
