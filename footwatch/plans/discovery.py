"""Discovery of date partitions that an upstream job wrote without updating the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footwatch.functions.dates import parse_day
from footwatch.functions.measures import row_count
from footwatch.sources.catalog import create_table, discover_partitions
from footwatch.sources.folders import Folder, materialize
from footwatch.sources.readers import CatalogSource
from footwatch.sources.schemas import SCHEMAS


def register_final_visits_table(spark: SparkSession, table: str, path: str) -> None:
    """Create a catalog table over the date-partitioned upstream ORC output if none exists."""
    columns = SCHEMAS["final_visits"].columns
    create_table(
        spark, table, Folder(spark, path).uri(), columns, ["visit_date"], "orc"
    )


def discover_final_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Register new ``visit_date=`` partitions of the final visits table and summarise it by day.

    ``newly_found`` flags days that were missing from the catalog; ``is_newest`` flags the latest day.
    """
    new_dates = [
        partition.removeprefix("visit_date=")
        for partition in discover_partitions(spark, table)
    ]
    daily_df = materialize(
        CatalogSource(table)
        .read(spark, "final_visits")
        .groupBy("visit_date")
        .agg(row_count(), F.sum("visit").alias("visits"))
        .withColumn("newly_found", col("visit_date").isin(new_dates))
        .withColumn("visit_date", parse_day(col("visit_date")))
        .filter(col("visit_date").isNotNull())
    )
    latest_date = daily_df.agg(F.max("visit_date")).scalar()
    return daily_df.withColumn("is_newest", col("visit_date") == latest_date)
