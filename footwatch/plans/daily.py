"""Maintenance operations for daily tables: refresh, reload, backfill and repair."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    sequence,
)

from footwatch.functions.conditions import first_match
from footwatch.functions.dates import (
    DateRange,
    DateFilter,
    DateSet,
    date_partition_path,
)
from footwatch.functions.measures import row_count, sum_columns
from footwatch.operators.frames import create_literal_df, distinct_days, union_by_name
from footwatch.operators.quality.coverage import count_rows_per_day
from footwatch.plans.recipes import TableSpec
from footwatch.sources.folders import materialize
from footwatch.sources.ledger import LoadLedger
from footwatch.sources.readers import Sources
from footwatch.sources.tables import Destination

ALL_DAYS = DateRange()


def half_month(day: date) -> tuple[int, int, bool]:
    """Return the default backfill chunk key, which splits each month after the 15th."""
    return day.year, day.month, day.day > 15


class DailyJob:
    """Keeps a daily table in sync with its sources. A failed write always raises."""

    def __init__(
        self, spec: TableSpec, sources: Sources, destination: Destination
    ) -> None:
        self.recipe = spec
        self.sources = sources
        self.table = destination.daily(spec.layout)
        self._ledger = LoadLedger(self.table)
        self._day = spec.layout.day_column

    def newest_day(self) -> date | None:
        """Return the latest loaded day, ignoring partitions left by a failed load."""
        return max(self._ledger.finished_days(), default=None)

    def missing_days(
        self, ready_day: date | None, start_date: date = date.min
    ) -> DateRange | None:
        """Return the range to load after the latest loaded day. See :func:`get_days_to_load`."""
        return get_days_to_load(self.newest_day(), ready_day, start_date)

    def source_days(self, days: DateRange) -> list[date]:
        """Return the days in the range for which the first fact table has rows, oldest first."""
        fact_table = self.recipe.facts[0]
        return distinct_days(
            count_rows_per_day({fact_table: self.sources.within(fact_table, days)}),
            "day",
        )

    def store(self, df: DataFrame) -> None:
        """Write the rows and mark their days complete in the ledger. Empty days are not marked."""
        self._ledger.open()
        self._ledger.record(self.table.replace_days(df))

    def refresh(self, ready_day: date | None, start_date: date = date.min) -> None:
        """Load all :meth:`missing_days` in a single query plan, without chunking."""
        days = self.missing_days(ready_day, start_date)
        if days is None:
            self.table.register()
        else:
            self.reload(days)

    def reload(self, days: DateFilter) -> None:
        """Recompute the given days. A day that now yields no rows keeps its existing partition."""
        self.store(self.recipe.build(self.sources, days))

    def backfill(
        self,
        days: DateRange = ALL_DAYS,
        chunk_key: Callable[[date], Hashable] = half_month,
    ) -> None:
        """Load the source's days in chunks, newest first, skipping completed days.

        Rerunning after a failure resumes from the interrupted chunk.
        """
        pending_days = set(self.source_days(days)) - set(self._ledger.finished_days())
        for _, chunk in groupby(sorted(pending_days, reverse=True), chunk_key):
            self.reload(DateSet(chunk))
        self.table.register()

    def check(self, days: DateRange = ALL_DAYS) -> DataFrame:
        """Compare stored and expected rows, marking each expected day ``missing``, ``stale`` or ``current``."""
        expected_df = self.recipe.build(self.sources, days).withColumn(
            "is_due", lit(True)
        )
        stored_df = self.table.read_days(
            [day for day in self.table.stored_days() if day in days]
        )
        state = first_match(
            {
                "missing": F.sum("stored") == 0,
                "stale": bool_or(col("stored") != col("due")),
            },
            otherwise="current",
        )
        return (
            union_by_name([expected_df, stored_df])
            .groupBy(*self.recipe.layout.columns)
            .agg(
                count("is_due").alias("due"), count_if(isnull("is_due")).alias("stored")
            )
            .groupBy(self._day)
            .agg(
                state.alias("state"),
                F.sum("stored").alias("rows_before"),
                *sum_columns("due"),
            )
            .filter(col("due") > 0)
            .drop("due")
        )

    def repair(self, days: DateRange = ALL_DAYS) -> DataFrame:
        """Reload the days that :meth:`check` finds missing or stale, and report on all expected days."""
        report_df = materialize(self.check(days))
        days_to_repair = distinct_days(
            report_df.filter(col("state") != "current"), self._day
        )
        if days_to_repair:
            self.reload(DateSet(days_to_repair))
        measure = self.recipe.measure
        stored_by_day = self.table.read_days(
            distinct_days(report_df, self._day)
        ).groupBy(self._day)
        totals_df = stored_by_day.agg(
            row_count("rows_after"), F.sum(measure).alias(f"{measure}_after")
        )
        return report_df.join(totals_df, self._day)


def get_days_to_load(
    last_loaded_day: date | None, ready_day: date | None, start_date: date
) -> DateRange | None:
    """Return the days after ``last_loaded_day`` through ``ready_day``, or None if there are none.

    An initial load begins at ``start_date``.
    """
    if (
        ready_day is None
        or ready_day < start_date
        or (last_loaded_day and ready_day <= last_loaded_day)
    ):
        return None
    return DateRange(
        last_loaded_day + timedelta(1) if last_loaded_day else start_date, ready_day
    )


def list_load_partitions(
    spark: SparkSession, ranges: Mapping[str, DateRange]
) -> DataFrame:
    """Return one row per table and day with its partition path and load order, newest first."""
    ranges_df = create_literal_df(
        spark,
        table_name=list(ranges),
        first=[days.first.isoformat() for days in ranges.values()],
        last=[days.last.isoformat() for days in ranges.values()],
    )
    days_desc = sequence(col("last").cast("date"), col("first").cast("date"))
    days_df = ranges_df.select(
        "table_name", posexplode(days_desc).alias("position", "load_day")
    )
    return days_df.select(
        col("table_name").cast("string"),
        "load_day",
        (col("position") + 1).alias("load_order"),
        date_partition_path(col("load_day")).alias("folder"),
    )
