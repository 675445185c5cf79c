"""Tests for the online and offline feed comparison, using hand-written rows."""

from __future__ import annotations

from footwatch.operators.attribution import reports
from tests.compare import assert_rows_equal
from tests.rows import PUBLISHERS, aug, campaign, offline, online


def test_unknown_publishers_count_toward_total_only(lake):
    rows = [
        online(5, 3, publisher_id=raw_id)
        for raw_id in ("007", " 7", "7.0", "abc", None, "9")
    ]
    lake.add(
        online_visits=[*rows, online(6, 2, publisher_id="7")], publisher_dim=PUBLISHERS
    )
    totals_df = lake.run(reports.attributed_visits_by_feed).select(
        "visits", "visit_ap", "visit_dp"
    )
    assert_rows_equal(totals_df, [(18, None, None), (2, None, 2)])


def test_filters_out_excluded_lag_buckets_and_mismatched_exposure_types(lake):
    rows = [online(lag_bucket_id=lag) for lag in ("-1", "7", "8", None, "07")]
    lake.add(online_visits=[*rows, offline()], offline_visits=[online()])
    assert_rows_equal(
        lake.run(reports.attributed_visits_by_feed).select("feed", "visits"),
        [("online", 1)],
    )


def test_comparison_left_joins_from_offline_feed_and_reconciliation_keeps_all_rows(
    lake,
):
    shared_keys = [{"adgroup_id": 1}, {"adgroup_id": None}, {"campaign_id": 404}]
    lake.add(
        offline_visits=[
            offline(5, 3, **key) for key in (*shared_keys, {"adgroup_id": 2})
        ],
        online_visits=[
            online(5, 4, **key) for key in (*shared_keys, {"adgroup_id": 3})
        ],
        campaign_dim=[campaign()],
    )
    assert_rows_equal(
        lake.run(reports.visits_comparison).select(
            "adgroup_id", "offline_visits", "online_visits"
        ),
        [(1, 3, 4), (2, 3, None), (None, 3, None)],
    )
    assert_rows_equal(
        lake.run(reports.feed_reconciliation).drop("visit_date"),
        [
            ("different", 1, 3, 4),
            ("offline_only", 2, 6, 0),
            ("online_only", 2, 0, 8),
            ("unknown_campaign", 1, 3, 4),
        ],
    )


def test_duplicate_campaign_keys_fan_out_comparison_join(lake):
    campaigns = [campaign(), campaign(business_type=2), campaign(account_id=2)]
    lake.add(offline_visits=[offline(5, 3)], campaign_dim=campaigns)
    visits_df = lake.run(reports.visits_comparison).select(
        "account_id", "offline_visits"
    )
    assert_rows_equal(visits_df, [(1, 6), (2, 3)])


def test_null_tenant_is_distinguished_from_grand_total(lake):
    lake.add(
        offline_visits=[offline(5, 3), offline(5, 5, campaign_id=2)],
        campaign_dim=[campaign(1), campaign(2, tenant_id=None)],
    )
    breakdown_df = lake.run(reports.visit_breakdown).filter("tenant_id IS NULL")
    assert_rows_equal(
        breakdown_df.select("level", "offline_visits"),
        [("campaign", 5), ("tenant", 5), ("total", 8)],
    )


def test_streak_ends_at_threshold_or_missing_day(lake):
    visits_by_day = {1: 13, 2: 13, 3: 13, 4: 12, 5: 7, 6: 7, 8: 7, 9: 7, 10: 7, 11: 8}
    lake.add(
        offline_visits=[offline(*item) for item in visits_by_day.items()],
        online_visits=[online(day, 10) for day in visits_by_day],
        campaign_dim=[campaign()],
    )
    assert_rows_equal(
        lake.run(reports.deviation_streaks),
        [
            (1, aug(1), aug(3), "above", 3, 39, 30),
            (1, aug(8), aug(10), "below", 3, 21, 30),
        ],
    )


def test_campaign_excess_treats_missing_baseline_days_as_zero(lake):
    baseline = [offline(1, 4, campaign_id=1), offline(2, 2, campaign_id=2)]
    spike = [
        offline(3, visits, campaign_id=campaign_id)
        for campaign_id, visits in enumerate([10, 10, 8, 8], 1)
    ]
    lake.add(offline_visits=baseline + spike, campaign_dim=map(campaign, [1, 2, 3, 4]))
    assert_rows_equal(
        lake.run(reports.tenant_spike_drivers).select(
            "driver_rank", "campaign_id", "excess"
        ),
        [(1, 2, 9.0), (2, 1, 8.0), (3, 3, 8.0)],
    )
