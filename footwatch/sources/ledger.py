"""Track which days of a daily table have been completely loaded.

Spark commits the partitions of a write one at a time, so a crash can leave a newer day stored and
an older one missing. Partition directories alone therefore cannot show where a load should resume.
"""

from __future__ import annotations

from datetime import date

from footwatch.functions.dates import DateRange, DateSet
from footwatch.sources.folders import Folder
from footwatch.sources.tables import DailyTable


class LoadLedger:
    """Keeps one marker file per contiguous range of loaded days in a table's ``_loads`` folder."""

    def __init__(self, table: DailyTable) -> None:
        self._table = table
        self._folder = Folder(table.spark, f"{table.path}/_loads")

    def open(self) -> None:
        """Initialize the ledger before the first write, treating pre-existing days as complete."""
        if not self._folder.exists():
            self.record(self._table.stored_days())
            self._folder.create()

    def record(self, days: list[date]) -> None:
        """Mark exactly these days as completely loaded."""
        for date_range in DateSet(days).runs:
            self._folder.mark(
                f"{date_range.first.isoformat()}_{date_range.last.isoformat()}"
            )

    def finished_days(self) -> list[date]:
        """Return stored days marked complete, oldest first, or all of them if no ledger exists."""
        stored_days = self._table.stored_days()
        if not self._folder.exists():
            return stored_days
        markers = (
            path.rsplit("/", 1)[-1]
            for path in self._folder.find("????-??-??_????-??-??")
        )
        loaded_ranges = [
            DateRange(*map(date.fromisoformat, name.split("_"))) for name in markers
        ]
        return [
            day
            for day in stored_days
            if any(day in date_range for date_range in loaded_ranges)
        ]
