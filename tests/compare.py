"""Assertion helpers for DataFrame rows, parity with reference SQL, and physical plans."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from footwatch.sources.schemas import SCHEMAS
from footwatch.statements import prepend_definitions

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in a folder."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    """Run a query in DuckDB with the library's shared SQL definitions and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(prepend_definitions(query)).fetchall()


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a self-contained SQL statement."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(statement)
        duckdb_types = [str(dtype).lower() for dtype in relation.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(relation.columns, duckdb_types)
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
        assert_rows_equal(df, relation.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that a plan has no keyless join, row-at-a-time Python UDF or unpartitioned window."""
    plan = get_physical_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    assert not re.search(
        r"windowspecdefinition\((specified|[^,]* (ASC|DESC) )", plan
    ), plan


def assert_entry_point(
    spark: SparkSession, entry_point: Callable, folders: list[str], statement: str
) -> None:
    """Check the result and plan of a report or job on several folders, in parallel to save time."""

    def check_folder(folder: str) -> None:
        result_df = entry_point(spark, folder)
        try:
            assert_matches_sql(result_df, folder, statement)
            assert_scalable_plan(result_df)
        except AssertionError as error:
            raise AssertionError(f"on {folder}: {error}") from error

    with ThreadPoolExecutor(len(folders)) as pool:
        list(pool.map(check_folder, folders))
