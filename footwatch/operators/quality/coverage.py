"""Date coverage and late-arriving data in the fact tables.

Rows are grouped by their raw date string first, so each distinct string is parsed only once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    to_date,
    when,
)

from footwatch.functions.measures import row_count, sum_columns, sum_or_zero
from footwatch.operators.frames import create_literal_df, union_by_name
from footwatch.sources.schemas import SCHEMAS


def count_rows_per_day(
    fact_tables: Mapping[str, DataFrame], **group_by: Column
) -> DataFrame:
    """Return partial ``row_count`` aggregates by ``table_name`` and ``day`` (null if malformed)."""
    group_columns = [column.alias(name) for name, column in group_by.items()]
    return union_by_name(
        df.groupBy(SCHEMAS[table].day_column, *group_columns)
        .agg(row_count())
        .select(lit(table), SCHEMAS[table].day(), *group_by, "row_count")
        .toDF("table_name", "day", *group_by, "row_count")
        for table, df in fact_tables.items()
    )


def compute_high_water_marks(fact_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's first and last day, with counts of missing days and undated rows."""
    daily_counts = count_rows_per_day(fact_tables)
    span_days = datediff(F.max("day"), F.min("day")) + 1
    return (
        union_by_name(
            [
                daily_counts,
                create_literal_df(
                    daily_counts.sparkSession, table_name=list(fact_tables)
                ),
            ]
        )
        .groupBy("table_name")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            coalesce(span_days - count_distinct("day"), lit(0)).alias("absent_days"),
            sum_or_zero(when(col("day").isNull(), col("row_count"))).alias(
                "undated_rows"
            ),
        )
    )


def late_arrival_profile(fact_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table and load delay in days, with the cumulative share of rows loaded."""
    table_window = Window.partitionBy("table_name")
    cumulative_rows = F.sum("row_count").over(table_window.orderBy("delay_days"))
    return (
        count_rows_per_day(fact_tables, load_date=to_date("loaded_at"))
        .groupBy("table_name", datediff("load_date", "day").alias("delay_days"))
        .agg(*sum_columns("row_count"), count("day").alias("dated"))
        .filter(col("dated") > 0)
        .drop("dated")
        .withColumn(
            "arrived_share", cumulative_rows / F.sum("row_count").over(table_window)
        )
    )
