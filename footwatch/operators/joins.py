"""Fact-to-lookup join helpers that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, concat_ws, greatest, octet_length

from footwatch.functions.measures import sum_or_zero
from footwatch.sources.schemas import quoted

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_TEXT_BYTES = 16 * 1024 * 1024

JoinHint = Callable[[DataFrame], DataFrame]


def can_broadcast(lookup: DataFrame) -> bool:
    """Check whether a DataFrame with a flat schema is small enough to broadcast.

    The scan stops at the first row beyond the limit, so the check is cheap even for large tables.
    """
    if not lookup.offset(MAX_BROADCAST_ROWS).isEmpty():
        return False
    string_cols = [name for name, dtype in lookup.dtypes if dtype == "string"]
    if not string_cols:
        return True
    text_bytes = lookup.agg(
        sum_or_zero(octet_length(concat_ws("", *string_cols)))
    ).first()[0]
    return text_bytes <= MAX_BROADCAST_TEXT_BYTES


def no_hint(lookup: DataFrame) -> DataFrame:
    """Return the lookup unchanged, letting Spark choose the join strategy."""
    return lookup


def choose_join_hint(keys_df: DataFrame) -> JoinHint:
    """Return a broadcast hint if ``keys_df`` is small enough, and a no-op otherwise.

    The hint is intended for lookups with one or two rows per key.
    """
    return broadcast if can_broadcast(keys_df) else no_hint


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Mark the lookup for broadcast if it is within the size limits."""
    return choose_join_hint(lookup)(lookup)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join to a lookup so that adaptive query execution can always split skewed partitions.

    Spark skips skew join optimization when the join shares its shuffle with an upstream or
    downstream aggregate or window on the same key, as most lookup joins here would. Wrapping the
    join keys in an identity expression that the optimizer preserves gives the join its own shuffle.
    A small lookup is still broadcast, which avoids the shuffle entirely.

    The result starts with the unmodified key columns of ``df``, so later filters on them are still
    pushed down to the scan. For the same reason, ``how`` must be an inner or left join type.
    """
    if how != "inner" and not how.startswith("left"):
        raise ValueError(f"a lookup cannot add rows of its own, as a {how} join would")
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [
        greatest(key, key) == greatest(alias, alias)
        for key, alias in key_aliases.items()
    ]
    left_df = df.select(
        *join_keys, *(quoted(name) for name in df.columns if name not in join_keys)
    )
    return left_df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
