"""Ingest validation: valid rows are partitioned by day and invalid rows are quarantined.

Source files are read as a checkpointed stream, so each is processed once, regardless of how late
its rows are or which other files are added or removed. A day's rows arrive over many micro-batches,
and each batch writes its own subpartition within the day. Writes are idempotent: a batch replayed
after a crash overwrites its own subpartitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_date

from footwatch.functions.measures import row_count
from footwatch.operators.frames import union_by_name
from footwatch.operators.quality.validation import (
    ACCEPTED,
    validate_feed,
    validate_visits,
)
from footwatch.sources.schemas import SCHEMAS
from footwatch.sources.tables import DailyTable, Destination, TableLayout
from footwatch.streaming.sinks import cached, start


def _build_ingest_layout(
    name: str, columns: dict[str, str], day_col: str, *outer_partitions: str
) -> TableLayout:
    return TableLayout(
        name,
        {**columns, day_col: "date", "arrival": "string"},
        day_col,
        outer_partitions,
        ("arrival",),
    )


_VISIT_COLUMNS = SCHEMAS["visits"].columns
_FEED_COLUMNS = {"feed": "string", **SCHEMAS["offline_visits"].columns}

ACCEPTED_VISITS = _build_ingest_layout(
    "accepted_visits", _VISIT_COLUMNS, "visit_day", "country"
)
VISIT_QUARANTINE = _build_ingest_layout(
    "visit_quarantine", {**_VISIT_COLUMNS, "outcome": "string"}, "load_date"
)
ACCEPTED_FEEDS = _build_ingest_layout(
    "accepted_feeds", _FEED_COLUMNS, "visit_day", "feed"
)
FEED_QUARANTINE = _build_ingest_layout(
    "feed_quarantine", {**_FEED_COLUMNS, "faults": "string"}, "load_date"
)


def _write_accepted_and_quarantined(
    validated_df: DataFrame,
    is_valid: Column,
    accepted_table: DailyTable,
    quarantine_table: DailyTable,
) -> None:
    """Process all new files, writing valid rows to the accepted table and the rest to quarantine."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        audit_columns = {"arrival": lit(batch_id), "load_date": to_date("loaded_at")}
        with cached(batch_df):
            for table, condition in (
                (accepted_table, is_valid),
                (quarantine_table, ~is_valid),
            ):
                table.replace_days(
                    batch_df.filter(condition).withColumns(audit_columns)
                )

    start(validated_df, accepted_table, write_batch, every=None).awaitTermination()


def ingest_visits(visits_df: DataFrame, destination: Destination) -> None:
    """Write a stream's valid rows by country and local day, and quarantine the rest with a reason."""
    tables = destination.daily(ACCEPTED_VISITS), destination.daily(VISIT_QUARANTINE)
    _write_accepted_and_quarantined(
        validate_visits(visits_df), col("outcome") == ACCEPTED, *tables
    )


def count_visit_outcomes(destination: Destination) -> DataFrame:
    """Count accepted and quarantined visit rows by load date and outcome."""
    accepted_df = (
        destination.daily(ACCEPTED_VISITS).read().withColumn("outcome", lit(ACCEPTED))
    )
    combined_df = union_by_name(
        [accepted_df, destination.daily(VISIT_QUARANTINE).read()]
    )
    return combined_df.groupBy(to_date("loaded_at").alias("load_date"), "outcome").agg(
        row_count()
    )


def ingest_feeds(
    offline_df: DataFrame, online_df: DataFrame, destination: Destination
) -> None:
    """Write both streams' valid rows by feed and day, and quarantine the rest with all their errors."""
    feeds = {"offline": offline_df, "online": online_df}
    combined_df = union_by_name(
        df.withColumn("feed", lit(name)) for name, df in feeds.items()
    )
    tables = destination.daily(ACCEPTED_FEEDS), destination.daily(FEED_QUARANTINE)
    _write_accepted_and_quarantined(
        validate_feed(combined_df), col("faults") == "", *tables
    )


def read_feed_quarantine(destination: Destination) -> DataFrame:
    """Return the quarantined attribution rows as received, with their ``feed`` and ``faults``."""
    return destination.daily(FEED_QUARANTINE).read().select(*_FEED_COLUMNS, "faults")
