"""Date and hour utilities.

Sources store wall-clock values without a time zone, so nothing here depends on the session time
zone. Malformed input returns null instead of raising, regardless of ANSI mode.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    coalesce,
    concat,
    date_add,
    dayofmonth,
    explode,
    expr,
    format_string,
    last_day,
    lit,
    lpad,
    make_date,
    make_dt_interval,
    sequence,
    substring,
    trunc,
    unix_date,
    when,
)

from footwatch.functions.conditions import any_of

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_STRING_PATTERN = rf"\A{_DATE_PATTERN}\z"
_HOUR_STRING_PATTERN = rf"\A{_DATE_PATTERN} (?:[01][0-9]|2[0-3])\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

HOURS = range(24)
SECONDS_PER_HOUR = 3600
ALL_HOURS_MASK = (1 << len(HOURS)) - 1

# Partition columns of a daily table, mapped to their (1-based position, length) in yyyy-MM-dd.
DATE_PARTITION_SLICES = {"y": (1, 4), "m": (6, 2), "d": (9, 2)}


def date_literal(day: date) -> Column:
    """Return a SQL ``DATE`` literal."""
    return expr(f"DATE '{day.isoformat()}'")


def is_valid_date(text: Column) -> Column:
    """Return whether a string is a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return text.rlike(_DATE_STRING_PATTERN) & parse_date_prefix(text).isNotNull()


def is_day_text(text: str) -> bool:
    """Apply the :func:`is_valid_date` check to a Python string, such as a directory name."""
    try:
        return bool(re.fullmatch(_DATE_PATTERN, text) and date.fromisoformat(text))
    except ValueError:
        return False


def is_valid_hour(text: Column) -> Column:
    """Return whether a string is a valid date and hour in strict ``yyyy-MM-dd HH`` format."""
    return text.rlike(_HOUR_STRING_PATTERN) & parse_date_prefix(text).isNotNull()


def parse_date_prefix(text: Column) -> Column:
    """Parse the date at the start of a string. Cheap but lenient, so use it on validated rows."""
    return text.try_cast("date")


def hour_of_day(text: Column) -> Column:
    """Extract the hour (0-23) from an already validated ``yyyy-MM-dd HH`` string."""
    return substring(text, 12, 2).try_cast("int")


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null if it is invalid."""
    return when(text.rlike(_DATE_STRING_PATTERN), parse_date_prefix(text))


def day_of_hour(text: Column) -> Column:
    """Extract the date from a ``yyyy-MM-dd HH`` string, returning null if it is invalid."""
    return when(text.rlike(_HOUR_STRING_PATTERN), parse_date_prefix(text))


def format_date_hour(day: Column, hour: Column) -> Column:
    """Format a date and an hour as ``yyyy-MM-dd HH``."""
    return concat(day.cast("string"), lit(" "), lpad(hour.cast("string"), 2, "0"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integer parts, or null unless they form a valid date in years 1-9999."""
    month_start = make_date(
        when(year.between(1, 9999), year), when(month.between(1, 12), month), lit(1)
    )
    valid_day = when(day.between(1, dayofmonth(last_day(month_start))), day)
    return date_add(month_start, valid_day - 1)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def date_partition_values(day: Column) -> dict[str, Column]:
    """Return the ``y``, ``m`` and ``d`` partition values for a date."""
    date_str = day.cast("string")
    return {
        column: substring(date_str, *span)
        for column, span in DATE_PARTITION_SLICES.items()
    }


def date_partition_path(day: Column) -> Column:
    """Return a date's partition path within a daily table, such as ``y=2024/m=08/d=05/``."""
    return format_string("y=%s/m=%s/d=%s/", *date_partition_values(day).values())


def hour_mask(hour: Column) -> Column:
    """Aggregate the hours (0-23) present in a group into a bitmask with one bit per hour."""
    bit = when(hour.between(0, 23), call_function("shiftleft", lit(1), hour))
    return bit_or(coalesce(bit, lit(0)))


def has_hour(mask: Column, hour: Column) -> Column:
    """Return whether an hour's bit is set in a bitmask from :func:`hour_mask`."""
    return bit_get(mask, hour) == 1


def explode_hours() -> Column:
    """Generate one row for each hour of the day."""
    return explode(sequence(lit(HOURS[0]), lit(HOURS[-1])))


def build_hourly_array(template: str) -> Column:
    """Build an array by evaluating an SQL template for each ``{hour}`` of the day."""
    return expr(f"array({', '.join(template.format(hour=hour) for hour in HOURS)})")


def to_epoch_hour(day: Column, hour: Column) -> Column:
    """Return wall-clock hours since the epoch. Consecutive hours differ by one across midnight."""
    return unix_date(day) * len(HOURS) + hour


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Convert a :func:`to_epoch_hour` value to the ``TIMESTAMP_NTZ`` at the start of that hour."""
    return expr(_EPOCH) + make_dt_interval(hours=epoch_hour)


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to wall-clock seconds since the epoch, as an exact decimal."""
    return (timestamp - expr(_EPOCH)).cast("decimal(18,6)")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. An omitted endpoint is unbounded."""

    first: date = date.min
    last: date = date.max

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def holds(self, day: Column) -> Column:
        """Return whether a date column is within the range."""
        return day.between(date_literal(self.first), date_literal(self.last))

    def holds_text(self, text: Column) -> Column:
        """Return whether a date or date-hour string is within the range.

        Comparing the raw string allows predicate pushdown, which prunes partitions and row groups.
        """
        return text.between(self.first.isoformat(), f"{self.last.isoformat()} 23")


class DateSet:
    """An arbitrary set of dates, filtered as contiguous ranges so that scans skip the gaps."""

    def __init__(self, days: Iterable[date]) -> None:
        self.runs: list[DateRange] = []
        for day in sorted(set(days)):
            is_consecutive = self.runs and (day - self.runs[-1].last).days == 1
            self.runs.append(
                DateRange(self.runs.pop().first if is_consecutive else day, day)
            )

    def holds(self, day: Column) -> Column:
        """Return whether a date column is in the set."""
        return any_of([date_range.holds(day) for date_range in self.runs])

    def holds_text(self, text: Column) -> Column:
        """Return whether a date or date-hour string falls on a date in the set."""
        return any_of([date_range.holds_text(text) for date_range in self.runs])


DateFilter = DateRange | DateSet
