"""Tests for the dashboard views served from the stored tables."""

from __future__ import annotations

from dataclasses import replace

import pytest

from footwatch.functions.dates import DateRange
from footwatch.plans import jobs
from footwatch.plans.dashboard import VIEWS, Dashboard
from footwatch.session import default_settings
from footwatch.sources.readers import Sources, get_file_source
from footwatch.sources.tables import Destination
from tests.compare import assert_rows_equal, get_physical_plan
from tests.rows import (
    PUBLISHERS,
    Lake,
    adgroup,
    aug,
    campaign,
    list_data_files,
    delivery,
    final,
    make_marker,
    make_markers,
    offline,
    online,
    make_rollout,
    make_visit,
)

WEEK = DateRange(aug(12), aug(18))


@pytest.fixture(scope="module")
def dashboard(spark, tmp_path_factory) -> Dashboard:
    """Return a dashboard over populated tables, with ``campaign_dim`` as its only source."""
    visits_by_day = {4: 1000, 5: 10, 12: 30, 19: 1}
    lake = Lake(spark, tmp_path_factory.mktemp("dashboard")).add(
        offline_visits=[
            *(offline(*item) for item in visits_by_day.items()),
            offline(12, 2, campaign_id=2),
        ],
        online_visits=[online(12, 20)],
        final_visits=[final(19)],
        ad_delivery=[delivery(11), delivery(18)],
        adgroup_dim=[adgroup()],
        visits=[make_visit(12)],
        publisher_dim=PUBLISHERS,
        campaign_dim=[campaign(1), campaign(2, account_id=2)],
        account_rollout=[make_rollout(1, aug(18)), make_rollout(2, None)],
        status_log=[
            make_marker("delivery", 19, log_source="secondary"),
            *make_markers("visits_us", 12),
        ],
    )
    destination = Destination.scratch(spark)
    lake.run(jobs.dashboard_overview, destination)
    campaign_sources = {"campaign_dim": get_file_source(lake.path, "campaign_dim")}
    return Dashboard(Sources(spark, campaign_sources), destination)


def test_overview_has_nulls_for_days_missing_from_a_table(dashboard):
    assert_rows_equal(
        replace(dashboard, days=WEEK).overview(),
        [
            (aug(12), None, None, None, None, 1, 32, 20, 12, 0.6),
            (aug(18), 10, 1, 1, 1.0, None, None, None, None, None),
        ],
    )


def test_weekly_scorecard_is_consistent_with_and_without_filters(dashboard):
    expected = [
        (aug(12), 1, 10, 30, 20, 0.5, 1, 0, True),
        (aug(12), 2, None, 2, None, None, 0, 0, False),
    ]
    assert_rows_equal(
        dashboard.campaign_scorecard().filter("day(week_start) = 12"), expected
    )
    assert_rows_equal(
        replace(dashboard, days=WEEK, campaign_id=1).campaign_scorecard(), expected[:1]
    )


@pytest.mark.parametrize("name", VIEWS)
def test_view_prunes_partitions_pushes_down_campaign_filter_and_is_read_only(
    spark, dashboard, name
):
    files_before = list_data_files(dashboard.destination.root)
    view_df = VIEWS[name](replace(dashboard, days=WEEK, campaign_id=1))
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(view_df)
    scans = [
        line for line in plan.splitlines() if "/m=08" in line and "campaign_id" in line
    ]
    assert scans and not view_df.isEmpty()
    for scan in scans:
        partition_filters = scan.split("PartitionFilters: ")[1].split("PushedFilters")[
            0
        ]
        assert (
            "2024-08-1" in partition_filters
            and "08-04" not in partition_filters
            and "08-19" not in partition_filters
        )
        assert "EqualTo(campaign_id,1)" in scan
    assert list_data_files(dashboard.destination.root) == files_before
