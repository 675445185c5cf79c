"""Window functions for daily time series.

These expect DataFrames already aggregated to one row per series and day or hour. The date range
then bounds the size of each window partition, even when the source data is skewed toward a hot
campaign or place.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, try_divide, unix_date

from footwatch.functions.conditions import is_true
from footwatch.functions.measures import to_wide_decimal


def daily_window(partition_cols: Sequence[str], date_col: str) -> WindowSpec:
    """Return a per-series window whose range frames are measured in calendar days."""
    return Window.partitionBy(*partition_cols).orderBy(unix_date(date_col))


def consecutive_run_id(partition_cols: Sequence[str], position: Column) -> Column:
    """Assign an ID to each run of consecutive positions in a series (gaps and islands).

    Positions must be distinct within a series.
    """
    return position - row_number().over(
        Window.partitionBy(*partition_cols).orderBy(position)
    )


@dataclass(frozen=True)
class SpikeRule:
    """Flags a day whose value exceeds ``factor`` times the mean of the preceding ``days`` days.

    Days missing from the series are excluded from the mean rather than treated as zero.
    """

    days: int = 7
    factor: float = 2

    def days_before(self, partition_cols: Sequence[str], date_col: str) -> WindowSpec:
        """Return the trailing baseline window, which excludes the current day."""
        return daily_window(partition_cols, date_col).rangeBetween(-self.days, -1)

    def columns(
        self, partition_cols: Sequence[str], date_col: str, value_col: str
    ) -> dict[str, Column]:
        """Return the ``baseline`` and ``is_spike`` column expressions."""
        window = self.days_before(partition_cols, date_col)
        prior_count = count(value_col).over(window)
        prior_sum = F.sum(value_col).over(window)
        is_spike = to_wide_decimal(col(value_col)) * prior_count > to_wide_decimal(
            prior_sum
        ) * to_wide_decimal(lit(self.factor))
        return {
            "baseline": try_divide(prior_sum, prior_count),
            "is_spike": is_true(is_spike),
        }


DEFAULT_SPIKE_RULE = SpikeRule()
