"""End-to-end tests for the monitor refresh."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from footwatch.operators.attribution import reports, trends
from footwatch.plans import jobs
from footwatch.plans.monitor import Monitor, RefreshError
from footwatch.sources.readers import Sources, get_file_source
from footwatch.sources.schemas import SCHEMAS, MissingColumnsError
from footwatch.sources.tables import DailyTable
from tests import rows
from tests.compare import assert_rows_equal
from tests.rows import RUN_DATE, aug, list_data_files, final, make_marker, make_markers


@pytest.fixture
def three_days(lake):
    """Populate the lake with facts for August 1-3, without any readiness markers."""
    days = (1, 2, 3)
    return lake.add(
        visits=[
            rows.make_visit(day, country=country)
            for day in days
            for country in ("us", "ca")
        ],
        offline_visits=map(rows.offline, days),
        online_visits=map(rows.online, days),
        ad_delivery=map(rows.delivery, days),
        adgroup_dim=[rows.adgroup()],
        campaign_dim=[rows.campaign()],
        publisher_dim=rows.PUBLISHERS,
    )


def make_delivery_marker(day: int) -> dict:
    return make_marker("delivery", day, log_source="secondary")


def test_each_table_loads_up_to_its_source_ready_date(spark, three_days, destination):
    def run_refresh() -> dict:
        summary = three_days.run(jobs.monitor_refresh_run, destination, RUN_DATE)
        return dict(summary.select("table_name", "stored_days").collect())

    three_days.add(
        status_log=[make_delivery_marker(2), *make_markers("visits_us", 2)],
        final_visits=[final(3)],
    )
    expected = {
        "campaign_monitor": 2,
        "true_visits_us": 2,
        "true_visits_ca": 0,
        "visits_comparison": 3,
        "component_status": 1,
    }
    assert run_refresh() == expected

    three_days.add(
        status_log=[
            make_delivery_marker(3),
            *make_markers("visits_us", 3),
            *make_markers("visits_ca", 2),
        ]
    )
    expected.update(campaign_monitor=3, true_visits_us=3, true_visits_ca=2)
    assert run_refresh() == expected
    for table, day_count in expected.items():
        assert spark.table(destination.catalog_name(table)).count() == day_count

    files_before = list_data_files(destination.root)
    assert run_refresh() == expected
    ((rewritten_path, _),) = (
        list_data_files(destination.root).items() - files_before.items()
    )
    assert rewritten_path.startswith("component_status/y=2024/m=09/d=01/")


def test_failed_table_is_reported_without_blocking_other_tables(
    spark, three_days, destination
):
    three_days.add(status_log=[make_delivery_marker(3)], final_visits=[final(3)])
    table_sources = {
        table: get_file_source(three_days.path, table) for table in SCHEMAS
    }
    table_sources["adgroup_budget"] = table_sources["adgroup_dim"]
    monitor = Monitor(Sources(spark, table_sources), destination, RUN_DATE)
    with pytest.raises(RefreshError, match="campaign_monitor failed") as exc_info:
        monitor.run()
    assert [type(error) for error in exc_info.value.failures.values()] == [
        MissingColumnsError
    ]
    loaded_tables_df = monitor.summary().filter("stored_rows > 0").select("table_name")
    assert_rows_equal(loaded_tables_df, [("visits_comparison",), ("component_status",)])


def test_write_failure_in_one_country_does_not_block_the_other(
    three_days, destination, monkeypatch
):
    original_replace_days = DailyTable.replace_days

    def fail_us_write(table, counts_df):
        if table.layout.name == "true_visits_us":
            raise OSError("disk full")
        return original_replace_days(table, counts_df)

    monkeypatch.setattr(DailyTable, "replace_days", fail_us_write)
    three_days.add(
        status_log=[*make_markers("visits_us", 3), *make_markers("visits_ca", 3)]
    )
    monitor = Monitor(three_days.sources, destination, RUN_DATE)
    with pytest.raises(OSError, match="disk full"):
        monitor.refresh_true_visits()
    assert_rows_equal(
        monitor.summary().filter("stored_rows > 0").select("table_name"),
        [("true_visits_ca",)],
    )


def test_status_table_keeps_one_row_per_run_date(lake, destination):
    lake.run(jobs.component_status_refresh, destination, aug(20))
    lake.run(jobs.component_status_refresh, destination, aug(21))
    lake.add(status_log=[make_marker("online", 19)])
    status_df = lake.run(jobs.component_status_refresh, destination, aug(21))
    assert_rows_equal(
        status_df.select("date_latest_refresh", "date_latest_online"),
        [
            (aug(20), None),
            (aug(21), aug(19)),
        ],
    )


def test_comparison_refresh_can_wait_for_both_feeds(three_days, destination):
    three_days.add(
        status_log=[make_marker("online", 3), make_marker("offline", 2)],
        final_visits=[final(3)],
    )
    comparison_df = three_days.run(
        jobs.visits_comparison_refresh, destination, RUN_DATE, wait_for_feeds=True
    )
    assert_rows_equal(comparison_df.select("visit_date"), [(aug(1),), (aug(2),)])


def test_dashboard_view_on_stored_comparison_matches_report(three_days):
    comparison_df = three_days.add(final_visits=[final(3)]).run(
        jobs.visits_comparison_refresh
    )
    assert_rows_equal(
        trends.visit_breakdown(comparison_df),
        three_days.run(reports.visit_breakdown).collect(),
    )


def test_backfill_plan_checks_destination_without_writing(three_days, destination):
    three_days.add(final_visits=[final(1)]).run(
        jobs.visits_comparison_refresh, destination
    )
    three_days.add(final_visits=[final(3)], status_log=[make_delivery_marker(2)])
    files_before = list_data_files(destination.root)
    assert_rows_equal(
        three_days.run(jobs.backfill_plan, destination, RUN_DATE, start_date=aug(2)),
        [
            ("visits_comparison", aug(3), 1, "y=2024/m=08/d=03/"),
            ("visits_comparison", aug(2), 2, "y=2024/m=08/d=02/"),
            ("campaign_monitor", aug(2), 1, "y=2024/m=08/d=02/"),
        ],
    )
    assert list_data_files(destination.root) == files_before


@pytest.mark.parametrize(
    ("wait_for_feeds", "days"), [(False, [1, 2, 3]), (True, [1, 2])]
)
def test_initial_load_matches_pending_loads(
    three_days, destination, wait_for_feeds, days
):
    three_days.add(
        status_log=[make_marker("online", 3), make_marker("offline", 2)],
        final_visits=[final(3)],
    )
    monitor = Monitor(
        three_days.sources, destination, RUN_DATE, wait_for_feeds=wait_for_feeds
    )
    expected = [(aug(day),) for day in days]
    assert_rows_equal(monitor.pending_loads().select("load_day"), expected)
    assert_rows_equal(
        monitor.refresh_visits_comparison().read().select("visit_date"), expected
    )
    assert monitor.pending_loads().isEmpty()


def test_final_day_is_computed_once_per_run(three_days, destination, monkeypatch):
    mock_final_day = Mock(return_value=None)
    monkeypatch.setattr(
        "footwatch.operators.freshness.status.final_day", mock_final_day
    )
    Monitor(three_days.sources, destination, RUN_DATE).run()
    mock_final_day.assert_called_once()
