"""Tests for the campaign monitor and the delivery audits, using hand-written rows."""

from __future__ import annotations

from footwatch.operators.delivery import reports
from tests.compare import assert_rows_equal
from tests.rows import adgroup, aug, delivery, offline, online, make_targeting


def test_monitor_requires_adgroup_match_but_not_other_lookups(lake):
    lake.add(
        ad_delivery=[
            delivery(5, 10),
            delivery(5, -3),
            delivery(adgroup_id=2),
            delivery(adgroup_id=404),
        ],
        adgroup_dim=[adgroup(1), adgroup(2, adgroup_status="ACTIVE ")],
    )
    assert_rows_equal(
        lake.run(reports.campaign_monitor), [(aug(5), 1, 1, None, None, 10)]
    )


def test_device_rule_fanout_inflates_monitor_but_not_visit_rate(lake):
    lake.add(
        ad_delivery=[delivery(5, 10)],
        adgroup_dim=[adgroup()],
        adgroup_targeting=[
            make_targeting("app"),
            make_targeting("web"),
            make_targeting("ott", target_type=5),
        ],
        online_visits=[online(5, 2), online(6, 50)],
    )
    assert_rows_equal(
        lake.run(reports.campaign_monitor), [(aug(5), 1, 1, "mobile", None, 20)]
    )
    assert_rows_equal(lake.run(reports.adgroup_fanout_audit), [(1, 0, 2, 10, 20, 10)])
    assert_rows_equal(
        lake.run(reports.visit_rate_by_device),
        [(aug(5), "mobile", 10, 0, 2, 0.0, 200.0)],
    )


def test_visits_without_delivery_are_flagged_from_fifteenth_idle_day(lake):
    lake.add(
        ad_delivery=[delivery(2), delivery(10, 0)],
        offline_visits=map(offline, [1, 2, 16, 17]),
    )
    flagged_df = lake.run(reports.visits_without_delivery).select(
        "visit_date", "idle_days"
    )
    assert_rows_equal(flagged_df, [(aug(1), None), (aug(17), 15)])


def test_delivery_without_visits_excludes_days_with_no_feed_rows(lake):
    other_adgroup_rows = [online(day, adgroup_id=2) for day in (1, 2, 4, 5, 6, 7)]
    lake.add(
        ad_delivery=map(delivery, range(1, 8)),
        adgroup_dim=[adgroup()],
        online_visits=[*other_adgroup_rows, online(7, None)],
    )
    assert_rows_equal(
        lake.run(reports.delivery_without_visits), [(1, aug(4), aug(6), 3, 30)]
    )
