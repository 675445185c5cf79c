"""Tests for source readers and table writers."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when, xxhash64
from footwatch.operators.frames import create_literal_df
from footwatch.plans.discovery import (
    register_final_visits_table,
    discover_final_partitions,
)
from footwatch.session import default_settings
from footwatch.sources import catalog
from footwatch.sources.folders import get_checkpoint_dir
from footwatch.sources.readers import CatalogSource, FileSource, JdbcSource, Sources
from footwatch.sources.schemas import SCHEMAS, MissingColumnsError
from footwatch.sources.tables import TableLayout
from tests.compare import assert_rows_equal
from tests.rows import aug_datetime, aug, list_data_files, delivery, final, make_marker

NUMBERS_LAYOUT = TableLayout(
    "numbers", {"day": "date", "number": "bigint"}, day_column="day"
)


def test_missing_column_fails_fast(spark, lake, tmp_path):
    path = str(tmp_path / "narrow")
    lake["visits"].drop("is_open").write.parquet(path)
    with pytest.raises(MissingColumnsError, match="visits lacks the columns is_open"):
        FileSource(path).read(spark, "visits")
    with pytest.raises(MissingColumnsError):
        FileSource(path).stream(spark, "visits")


def test_stream_can_start_on_empty_directory(spark, tmp_path):
    stream_df = FileSource(str(tmp_path)).stream(spark, "visits")
    assert stream_df.isStreaming and dict(stream_df.dtypes) == SCHEMAS["visits"].columns


def test_partition_columns_use_declared_types(spark, lake, tmp_path):
    path = str(tmp_path / "by_key")
    lake.add(status_log=[make_marker("007", 5)])["status_log"].write.partitionBy(
        "log_key"
    ).orc(path)
    log_df = FileSource(path, "orc").read(spark, "status_log")
    assert dict(log_df.dtypes) == SCHEMAS["status_log"].columns
    assert log_df.first().log_key == "007"


def test_sources_are_unioned_with_column_and_value_mappings(spark, lake, tmp_path):
    path = str(tmp_path / "log")
    log_df = lake.add(
        status_log=[make_marker("/jobs/ads", 5), make_marker("other", 5)]
    )["status_log"]
    log_df.drop("log_source").withColumnRenamed("log_key", "key").write.parquet(path)
    log_sources = [
        FileSource(path, columns={"log_source": "'primary'", "log_key": "key"}),
        FileSource(
            path,
            columns={"log_source": "'secondary'", "log_key": "key"},
            values={"log_key": {"/jobs/ads": "delivery"}},
        ),
    ]
    assert_rows_equal(
        Sources(spark, {"status_log": log_sources})["status_log"].select(
            "log_source", "log_key"
        ),
        [
            ("primary", "/jobs/ads"),
            ("primary", "other"),
            ("secondary", "delivery"),
            ("secondary", "other"),
        ],
    )


def test_sources_cache_file_listing_until_reopened(lake):
    sources = lake.sources
    assert sources["final_visits"].count() == 0
    lake.add(final_visits=[final(5)])
    assert sources["final_visits"].count() == 0
    assert sources.reopened()["final_visits"].count() == 1


@pytest.fixture
def database(spark) -> str:
    """Return the JDBC URL of an embedded in-memory Derby database (no server required)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.mark.parametrize("split_column", [None, '"campaign_id"', '"delivery_date"'])
def test_jdbc_read_returns_all_rows_for_any_partition_column(
    spark, lake, database, split_column
):
    rows = [delivery(day, campaign_id=day * 2**40) for day in range(1, 9)]
    rows += [delivery(campaign_id=None, delivery_date=None)] * 2
    expected_df = lake.add(ad_delivery=rows)["ad_delivery"]
    expected_df.write.jdbc(database, "ads")
    for relation in ({"table": "ads"}, {"query": "SELECT * FROM ads"}):
        source = JdbcSource(database, split_column=split_column, splits=3, **relation)
        actual_df = source.read(spark, "ad_delivery")
        assert actual_df.dtypes == expected_df.dtypes
        assert actual_df.rdd.getNumPartitions() == (3 if split_column else 1)
        assert_rows_equal(actual_df, expected_df.collect())


def test_jdbc_read_partitions_empty_table_and_rejects_missing_columns(
    spark, lake, database
):
    lake["ad_delivery"].write.jdbc(database, "ads")
    source = JdbcSource(database, "ads", split_column='"campaign_id"')
    assert source.read(spark, "ad_delivery").isEmpty()
    with pytest.raises(MissingColumnsError):
        JdbcSource(database, query='SELECT "campaign_id" FROM ads').read(
            spark, "ad_delivery"
        )


def test_jdbc_source_repr_omits_credentials():
    # Dummy password, used only in this test.
    source = JdbcSource(
        "jdbc:x://host?password=pretend", "ads", options={"password": "pretend"}
    )
    assert "pretend" not in repr(source)


def test_externally_added_partitions_are_discovered_once(spark, lake, destination):
    df = lake.add(final_visits=[final(1), final(2), final(2), final(3)])["final_visits"]
    table = destination.catalog_name("final")
    path = destination.path("final")

    def write_partition(day: int) -> None:
        partition_df = df.filter(col("visit_date") == aug(day).isoformat())
        partition_df.write.orc(path, "append", "visit_date")

    write_partition(1)
    register_final_visits_table(spark, table, path)
    assert catalog.discover_partitions(spark, table) == ["visit_date=2024-08-01"]

    write_partition(2)
    assert CatalogSource(table).read(spark, "final_visits").count() == 1
    assert_rows_equal(
        discover_final_partitions(spark, table),
        [
            (aug(1), 1, 1, False, False),
            (aug(2), 2, 2, True, True),
        ],
    )
    assert discover_final_partitions(spark, table).filter("newly_found").isEmpty()

    write_partition(3)
    assert CatalogSource(table, discover=True).read(spark, "final_visits").count() == 4


def test_replace_days_overwrites_only_written_partitions(spark, destination):
    table = destination.daily(NUMBERS_LAYOUT)
    assert table.read().isEmpty() and table.stored_days() == []
    table.replace_days(
        create_literal_df(spark, day=[aug(1), aug(2), aug(2)], number=[1, 2, 3])
    )
    (first_day_file,) = [
        file for file in list_data_files(table.path).items() if "d=01" in file[0]
    ]
    assert first_day_file[0].startswith("y=2024/m=08/d=01/") and first_day_file[
        0
    ].endswith(".snappy.parquet")

    table.replace_days(create_literal_df(spark, day=[aug(2)], number=[4]))
    table.replace_days(table.read().limit(0))
    table.register()

    assert first_day_file in list_data_files(table.path).items()
    assert_rows_equal(table.read_days([aug(2), aug(40)]), [(aug(2), 4)])
    assert_rows_equal(
        spark.table(table.catalog_name),
        [(aug(1), 1, "2024", "08", "01"), (aug(2), 4, "2024", "08", "02")],
    )


def test_catalog_partitions_match_stored_days(spark, destination):
    table = destination.daily(NUMBERS_LAYOUT)
    days = [aug(day) for day in range(-20, 20)]
    table.replace_days(create_literal_df(spark, day=days, number=range(len(days))))
    table.register()
    assert table.stored_days() == days
    expected_partitions = {f"{day:y=%Y/m=%m/d=%d}" for day in days}
    assert catalog.list_partitions(spark, table.catalog_name) == expected_partitions


def test_daily_table_supports_min_and_max_dates(spark, destination):
    table = destination.daily(NUMBERS_LAYOUT)
    table.replace_days(
        create_literal_df(spark, day=["0001-01-01", "9999-12-31"], number=[1, 2])
    )
    assert table.stored_days() == [date.min, date.max]
    assert_rows_equal(table.read_days([date.min]), [(date.min, 1)])


def test_only_large_partitions_are_split_into_multiple_files(spark, destination):
    table = destination.daily(NUMBERS_LAYOUT)
    skewed_day = when(col("id") % 10000 == 0, aug(1)).otherwise(aug(2)).alias("day")
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        table.replace_days(
            spark.range(0, 100_000, 1, 8).select(
                skewed_day, xxhash64("id").alias("number")
            )
        )
    partition_dirs = [Path(path).parent.name for path in list_data_files(table.path)]
    assert partition_dirs.count("d=01") == 1 and partition_dirs.count("d=02") > 1


def test_snapshot_is_replaced_atomically(spark, destination):
    snapshot = destination.snapshot("latest")
    snapshot.replace(spark.range(5))
    assert_rows_equal(snapshot.replace(spark.range(1)), [(0,)])
    assert all(path.endswith(".gz.parquet") for path in list_data_files(snapshot.path))
    with pytest.raises(SparkRuntimeException, match="broken source"):
        snapshot.replace(
            spark.range(1).select(raise_error("broken source").cast("long"))
        )
    assert_rows_equal(snapshot.read(), [(0,)])
    assert_rows_equal(spark.table(snapshot.catalog_name), [(0,)])


def test_unpublished_snapshot_is_not_visible_to_readers(
    spark, destination, monkeypatch
):
    snapshot = destination.snapshot("latest")
    with pytest.raises(FileNotFoundError):
        snapshot.read()
    first_version_df = snapshot.replace(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crashed"):
        patch.setattr(
            "footwatch.sources.folders.Folder.mark",
            Mock(side_effect=OSError("crashed")),
        )
        snapshot.replace(spark.range(7, 9))
    assert_rows_equal(snapshot.read(), [(0,)])
    snapshot.replace(spark.range(5, 6))
    assert_rows_equal(snapshot.read(), [(5,)])
    assert_rows_equal(first_version_df, [(0,)])


def test_replace_days_registers_only_written_partitions(spark, destination):
    table = destination.daily(NUMBERS_LAYOUT)
    for writer, day in ((table, 1), (replace(table, catalog_name=None), 2), (table, 3)):
        assert writer.replace_days(
            create_literal_df(spark, day=[aug(day)], number=[day])
        ) == [aug(day)]
    assert_rows_equal(spark.table(table.catalog_name).select("number"), [(1,), (3,)])


def test_checkpoint_dir_must_be_configured_on_cluster():
    def make_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=sc)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
