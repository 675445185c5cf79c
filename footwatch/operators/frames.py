"""Helpers for unioning DataFrames and converting between small DataFrames and Python lists."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(spark: SparkSession, **columns: Sequence[object]) -> DataFrame:
    """Create a DataFrame from equal-length lists of literals without using a Python worker."""
    arrays = [lit(list(values)).alias(name) for name, values in columns.items()]
    return spark.range(1, numPartitions=1).select(inline(arrays_zip(*arrays)))


def distinct_days(df: DataFrame, date_col: str) -> list[date]:
    """Collect a column's distinct non-null dates in ascending order.

    Dates have low cardinality, so they are safe to collect to the driver.
    """
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())
