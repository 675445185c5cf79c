"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, repeat, when, xxhash64

from footwatch.functions.dates import DateRange
from footwatch.operators import joins
from footwatch.operators.attribution import reports as attribution
from footwatch.operators.freshness import status
from footwatch.operators.visits import reports as visits
from footwatch.plans.recipes import TABLE_SPECS
from footwatch.session import default_settings, overridden_settings
from footwatch.sources.readers import Sources
from footwatch.sources.schemas import SCHEMAS
from footwatch.statements import load_statement
from tests.compare import assert_matches_sql, get_physical_plan
from tests.rows import RUN_DATE, aug

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


def find_table_scans(df: DataFrame, table: str) -> list[str]:
    with default_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return [
            line
            for line in get_physical_plan(df).splitlines()
            if f"/{table}.parquet" in line
        ]


@pytest.mark.parametrize("recipe", TABLE_SPECS.values(), ids=TABLE_SPECS)
def test_date_range_is_pushed_down_to_single_fact_scan(spark, folder, recipe):
    df = recipe.build(Sources(spark, folder), DateRange(aug(2), aug(3)))
    for fact_table in recipe.facts:
        (scan,) = find_table_scans(df, fact_table)
        day_column = SCHEMAS[fact_table].day_column
        assert f"GreaterThanOrEqual({day_column},2024-08-02)" in scan
        assert f"LessThanOrEqual({day_column},2024-08-03" in scan
        assert "loaded_at" not in scan


def test_campaign_and_date_filters_are_pushed_down_to_feed_scans(spark, folder):
    df = attribution.visits_comparison(
        spark, folder, DateRange(aug(5), aug(11)), campaign_id=7
    )
    for (scan,) in (
        find_table_scans(df, "offline_visits"),
        find_table_scans(df, "online_visits"),
    ):
        assert (
            "EqualTo(campaign_id,7)" in scan
            and "OrEqual(visit_date,2024-08-05)" in scan
        )


def test_filter_after_lookup_join_is_pushed_down_to_feed_scans(spark, folder):
    df = attribution.visits_comparison(spark, folder).filter("campaign_id = 7")
    for (scan,) in (
        find_table_scans(df, "offline_visits"),
        find_table_scans(df, "online_visits"),
    ):
        assert "EqualTo(campaign_id,7)" in scan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, how):
    rows = [("x", 1, "a"), ("x", 1, "a"), ("y", None, "a"), ("z", 2, "b")]
    df = spark.createDataFrame(rows, "`odd.name` string, number int, letter string")
    lookup_df = df.filter("letter = 'a'").groupBy("number", "letter").count()
    expected_df = df.join(lookup_df, ["letter", "number"], how)
    joined_df = joins.join_lookup(df, lookup_df, ["letter", "number"], how)
    assert joined_df.dtypes == expected_df.dtypes
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        joins.join_lookup(spark.range(1), spark.range(2), "id", "full")


def test_lookback_filter_is_pushed_down_to_status_log_scans(spark, folder):
    df = status.evaluate_probes(
        Sources(spark, folder)["status_log"], status.READINESS_PROBES, RUN_DATE
    )
    log_date_scan, write_time_scan = find_table_scans(df, "status_log")
    assert "GreaterThan(log_year,2024)" in log_date_scan
    assert "GreaterThanOrEqual(written_at,2024-08-02" in write_time_scan


def test_final_day_reads_only_latest_valid_partition(spark, tmp_path):
    visit_dates = explode(lit(["2024-08-01", "2024-08-02", "2024-08-32", "2024-8-9"]))
    spark.range(1).withColumn("visit_date", visit_dates).write.orc(
        str(tmp_path), "append", "visit_date"
    )
    # Corrupt the older partition so that any attempt to read it fails.
    for path in tmp_path.glob("visit_date=2024-08-01/*.orc"):
        path.write_bytes(b"not a table")
    df = spark.read.schema("id long, visit_date string").orc(str(tmp_path))
    assert status.final_day(df) == aug(2)


def test_funnel_scans_visits_once(spark, folder):
    assert (
        len(find_table_scans(visits.visit_filter_funnel(spark, folder), "visits")) == 1
    )


def test_publisher_pairs_use_partial_aggregation(spark, folder, monkeypatch):
    monkeypatch.setattr(
        "footwatch.operators.visits.publishers.materialize", lambda df: df
    )
    plan = get_physical_plan(visits.publisher_overlap(spark, folder))
    assert re.search(
        r"keys=\[publisher_a#\d+L, publisher_b#\d+L\], functions=\[partial_sum", plan
    )
    assert "Arrow" not in plan


def test_comparison_uses_single_shuffle_for_both_feeds(spark, folder):
    plan = get_physical_plan(attribution.visits_comparison(spark, folder))
    assert len(re.findall(r"Exchange hashpartitioning\(visit_date", plan)) == 1


def test_rankings_apply_window_group_limit_before_shuffle(spark, folder):
    for report in (
        attribution.top_campaign_deviations,
        attribution.tenant_spike_drivers,
    ):
        with default_settings(spark, NO_AUTOMATIC_BROADCAST):
            assert re.search(
                r"WindowGroupLimit .* Partial", get_physical_plan(report(spark, folder))
            )


def test_can_broadcast_enforces_row_and_size_limits(spark):
    assert joins.can_broadcast(spark.range(joins.MAX_BROADCAST_ROWS))
    assert not joins.can_broadcast(spark.range(joins.MAX_BROADCAST_ROWS + 1))
    assert not joins.can_broadcast(
        spark.range(20_000).select(repeat(lit("x"), 1000).alias("text"))
    )


def test_true_visits_match_sql_when_publishers_exceed_broadcast_limit(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    with default_settings(spark, NO_AUTOMATIC_BROADCAST):
        daily_df = visits.true_visits_daily(spark, folder)
        assert "Broadcast" not in get_physical_plan(daily_df)
        assert_matches_sql(daily_df, folder, load_statement("true_visits_daily"))


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    settings = {
        **NO_AUTOMATIC_BROADCAST,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.shuffle.partitions": "32",
    }
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(0, 90_000, 1, 8).select(skewed_key, xxhash64("id").alias("value"))
    joined_df = joins.join_lookup(df, df.groupBy("key").count(), "key")
    result = joined_df.groupBy("key").agg(F.max("value"), F.max("count").alias("size"))
    with overridden_settings(spark, settings):
        assert sum(row.size for row in result.collect()) == 90_000
    assert "skew=true" in get_physical_plan(result)
