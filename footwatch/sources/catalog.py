"""Helpers for registering databases, tables, views and partitions in the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from footwatch.sources.schemas import to_ddl, quoted


def create_database(spark: SparkSession, name: str, path: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        {"name": name, "path": path},
    )


def create_table(
    spark: SparkSession,
    name: str,
    path: str,
    columns: dict[str, str],
    partition_by: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Create an external table at ``path`` if it does not exist. No partitions are registered."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(columns)}) USING {file_format} "
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))}) LOCATION :path",
        {"name": name, "path": path},
    )


def add_partitions(
    spark: SparkSession, name: str, partitions: Sequence[Mapping[str, str]]
) -> None:
    """Register the given partition specs without listing the table's other directories."""
    param_names: dict[str, str] = {}

    def bind_param(value: str) -> str:
        return ":" + param_names.setdefault(value, f"value{len(param_names)}")

    clauses = " ".join(
        f"PARTITION ({', '.join(f'{quoted(column)} = {bind_param(spec[column])}' for column in spec)})"
        for spec in partitions
    )
    sql_args = {"name": name, **{param: value for value, param in param_names.items()}}
    spark.sql(f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {clauses}", sql_args)


def create_or_replace_view(spark: SparkSession, name: str, path: str) -> None:
    """Create or replace a view over the Parquet files at ``path``."""
    query = f"SELECT * FROM parquet.{quoted(path)}"
    spark.sql(f"CREATE OR REPLACE VIEW IDENTIFIER(:name) AS {query}", {"name": name})


def list_partitions(spark: SparkSession, name: str) -> set[str]:
    """Return a table's registered partitions, formatted like ``y=2024/m=08/d=05``."""
    partitions_df = spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", {"name": name})
    return {row.partition for row in partitions_df.collect()}


def discover_partitions(spark: SparkSession, name: str) -> list[str]:
    """Register and return the partitions that exist in storage but not in the catalog."""
    existing = list_partitions(spark, name)
    spark.catalog.recoverPartitions(name)
    return sorted(list_partitions(spark, name) - existing)
