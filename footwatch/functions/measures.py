"""Aggregate and metric expressions with consistent null handling across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is null when there are no non-null values."""
    return [F.sum(column).alias(column) for column in columns]


def sum_columns_or_zero(*columns: str) -> list[Column]:
    """Apply :func:`sum_or_zero` to each column, keeping its name."""
    return [sum_or_zero(column).alias(column) for column in columns]


def row_count(alias: str = "row_count") -> Column:
    """Count the rows in each group."""
    return count(lit(1)).alias(alias)


def relative_deviation(offline: Column, online: Column) -> Column:
    """Return ``(offline - online) / online``, or null if ``online`` is null or 0."""
    return try_divide(offline - online, online)


def to_wide_decimal(value: Column) -> Column:
    """Cast to a wide decimal so that products compare without rounding error or overflow."""
    return value.cast("decimal(26,6)")
