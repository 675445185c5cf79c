"""Audits for orphaned foreign keys and duplicate dimension keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, struct, when

from footwatch.functions.conditions import first_match
from footwatch.functions.measures import row_count, sum_or_zero
from footwatch.operators.frames import create_literal_df, union_by_name

# Maps each (fact table, foreign key) to the (dimension table, key) it references.
FOREIGN_KEYS = {
    ("ad_delivery", "campaign_id"): ("campaign_dim", "campaign_id"),
    ("ad_delivery", "adgroup_id"): ("adgroup_dim", "adgroup_id"),
    ("online_visits", "campaign_id"): ("campaign_dim", "campaign_id"),
    ("online_visits", "adgroup_id"): ("adgroup_dim", "adgroup_id"),
    ("online_visits", "publisher_id"): ("publisher_dim", "publisher_id"),
    ("offline_visits", "campaign_id"): ("campaign_dim", "campaign_id"),
    ("offline_visits", "adgroup_id"): ("adgroup_dim", "adgroup_id"),
    ("offline_visits", "publisher_id"): ("publisher_dim", "publisher_id"),
    ("visits", "pub_id"): ("publisher_dim", "publisher_id"),
}

# Conflict types for duplicate campaign rows, most severe first, and the columns compared for each.
_CONFLICT_COLUMNS = {
    "owner": ("account_id", "tenant_id"),
    "codes": ("business_line", "business_type"),
}


def _count_key_values(df: DataFrame, column: str) -> DataFrame:
    """Count occurrences of each value or array element, casting keys to string after counting."""
    is_array = dict(df.dtypes)[column].startswith("array")
    values = df.select((explode(column) if is_array else col(column)).alias("key"))
    counts = values.groupBy("key").agg(row_count("refs"))
    return counts.withColumn("key", col("key").cast("string"))


def orphan_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and orphaned references for each of the ``FOREIGN_KEYS``."""
    fact_keys = union_by_name(
        _count_key_values(tables[table], column).withColumns(
            {
                "table_name": lit(table),
                "column_name": lit(column),
                "dimension": lit(dimension),
            }
        )
        for (table, column), (dimension, _) in FOREIGN_KEYS.items()
    )
    dimension_keys = union_by_name(
        tables[dimension]
        .select(col(key).cast("string").alias("key"))
        .withColumn("dimension", lit(dimension))
        for dimension, key in dict.fromkeys(FOREIGN_KEYS.values())
    ).distinct()
    joined_keys = fact_keys.join(
        dimension_keys.withColumn("known", lit(True)), ["dimension", "key"], "left"
    )

    table_names, column_names = zip(*FOREIGN_KEYS)
    all_foreign_keys = create_literal_df(
        fact_keys.sparkSession, table_name=table_names, column_name=column_names
    )
    is_orphan = col("key").isNotNull() & col("known").isNull()
    return (
        union_by_name([joined_keys, all_foreign_keys])
        .groupBy("table_name", "column_name")
        .agg(
            sum_or_zero("refs").alias("refs"),
            sum_or_zero(when(col("key").isNull(), col("refs"))).alias("null_refs"),
            sum_or_zero(when(is_orphan, col("refs"))).alias("orphan_refs"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )


def campaign_conflict_audit(
    campaigns: DataFrame, eligible_offline_visits: DataFrame
) -> DataFrame:
    """Report duplicate campaigns with their conflict type and the excess visits from join fan-out."""

    def has_conflict(columns: tuple[str, ...]) -> Column:
        return F.min(struct(*columns)) != F.max(struct(*columns))

    conflict_columns = {**_CONFLICT_COLUMNS, "details": tuple(campaigns.columns)}
    conflict_type = first_match(
        {name: has_conflict(columns) for name, columns in conflict_columns.items()},
        "copy",
    )
    visit_totals = eligible_offline_visits.groupBy("campaign_id").agg(
        F.sum("visit").alias("offline_visits")
    )
    return (
        campaigns.groupBy("campaign_id")
        .agg(row_count("dim_rows"), conflict_type.alias("conflict"))
        .filter(col("dim_rows") > 1)
        .join(visit_totals, "campaign_id", "left")
        .fillna({"offline_visits": 0})
        .withColumn("excess_visits", col("offline_visits") * (col("dim_rows") - 1))
    )
