"""Exact medians for groups that are too large to process in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor

from footwatch.functions.measures import row_count
from footwatch.operators.joins import JoinHint, join_lookup, no_hint


def exact_median(
    df: DataFrame,
    by: str,
    value: Column,
    bin_width: float,
    join_hint: JoinHint = no_hint,
) -> DataFrame:
    """Compute the exact ``median`` of a non-null value per group.

    Even-sized groups use the mean of the two middle values. A histogram locates the one or two
    bins containing the middle ranks, and only the distinct values in those bins are sorted, so
    ``bin_width`` affects performance but never the result. ``df`` is scanned twice, and
    ``join_hint`` is applied to a lookup with up to two rows per group.
    """
    binned_df = df.select(
        by, value.alias("value"), floor(value / bin_width).alias("bin")
    )
    group_size = col("size")
    rows_before = col("before")
    count = col("row_count")
    # True if ranks rows_before + 1 through rows_before + count include a middle rank of the group.
    contains_median = (2 * rows_before <= group_size) & (
        2 * (rows_before + count) >= group_size
    )

    group_window = Window.partitionBy(by)
    median_bins_df = (
        binned_df.groupBy(by, "bin")
        .agg(row_count())
        .withColumn("size", F.sum(count).over(group_window))
        .withColumn("before", F.sum(count).over(group_window.orderBy("bin")) - count)
        .filter(contains_median)
        .drop("row_count")
    )
    bin_window = Window.partitionBy(by, "bin").orderBy("value")
    return (
        join_lookup(binned_df, join_hint(median_bins_df), [by, "bin"])
        .groupBy(by, "bin", "size", "before", "value")
        .agg(row_count())
        .repartition(by)
        .withColumn("before", rows_before + F.sum(count).over(bin_window) - count)
        .filter(contains_median)
        .groupBy(by)
        .agg(avg("value").alias("median"))
    )
