"""Partition blocks of rows into bounded-size tiles for pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from footwatch.operators.joins import join_lookup

TILE_KEY_COLUMNS = ["block", "low", "high"]


def slice_blocks(df: DataFrame, key: str, weight: Column, capacity: int) -> DataFrame:
    """Hash-partition each ``block`` by ``key`` into slices of about ``capacity`` total ``weight``.

    Rows where ``host`` is true get a ``slice`` in ``[0, host_slices)``. Non-host rows get one in
    ``[host_slices, slices)``.
    """

    def count_slices(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / capacity)

    is_host = col("host")
    host_slices = col("host_slices")
    total_slices = col("slices")
    slice_counts = df.groupBy("block").agg(
        count_slices(is_host).alias("host_slices"),
        (count_slices(is_host) + count_slices(~is_host)).alias("slices"),
    )
    key_hash = xxhash64(key, lit("slice"))
    slice_id = when(is_host, pmod(key_hash, host_slices)).otherwise(
        host_slices + pmod(key_hash, total_slices - host_slices)
    )
    return join_lookup(df, slice_counts, "block").withColumn("slice", slice_id)


def pair_slices(sliced_df: DataFrame, partner_slices: Column) -> DataFrame:
    """Replicate each row per partner slice, keyed by the tile (``low``, ``high``) of the pair."""
    paired_df = sliced_df.withColumn("partner", explode(partner_slices))
    tile_keys = {"low": least("slice", "partner"), "high": greatest("slice", "partner")}
    return paired_df.withColumns(tile_keys).drop(
        "partner", "host", "host_slices", "slices"
    )


def build_covering_tiles(sliced_df: DataFrame) -> DataFrame:
    """Build tiles that pair each host row with every row in its block, skipping non-host pairs."""
    last_slice = when(col("host"), col("slices")).otherwise(col("host_slices")) - 1
    return pair_slices(
        sliced_df.filter(col("host_slices") > 0), sequence(lit(0), last_slice)
    )
