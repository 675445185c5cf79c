"""Boolean column expressions with consistent null handling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def is_true(condition: Column) -> Column:
    """Return whether a condition is true, treating null as false."""
    return coalesce(condition, lit(False))


def is_false_or_null(condition: Column) -> Column:
    """Return whether a condition is false or null."""
    return ~is_true(condition)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR. The expression tree is balanced, so long lists are safe."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first case whose condition is true, or ``otherwise``."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
