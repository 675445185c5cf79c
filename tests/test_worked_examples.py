"""Report tests on small inputs, with hand-computed results covering nulls, ties and boundaries.

5 August 2024 is a Monday.
"""

from __future__ import annotations

from datetime import date

import pytest

from footwatch.cli import REPORTS
from tests.compare import assert_rows_equal
from tests.rows import (
    PUBLISHERS,
    adgroup,
    aug_datetime,
    aug,
    campaign,
    delivery,
    final,
    make_marker,
    offline,
    online,
    make_rollout,
    make_visit,
)


@pytest.fixture
def report(lake):
    return lambda name, **tables: lake.add(publisher_dim=PUBLISHERS, **tables).run(
        REPORTS[name]
    )


def test_trend_deviation_is_null_without_online_visits(report):
    result = report(
        "visit_trend",
        offline_visits=[
            offline(1, 6),
            offline(2, 5),
            offline(3, 5),
            offline(4, 9, campaign_id=8),
        ],
        online_visits=[
            online(1, 4),
            online(1, 70, adgroup_id=2),
            online(3, 0),
            online(5, 1),
        ],
        campaign_dim=[campaign(), campaign()],
    )
    assert_rows_equal(
        result,
        [
            (aug(1), 12, 8, 4, 0.5),
            (aug(2), 10, None, None, None),
            (aug(3), 10, 0, 10, None),
        ],
    )


def test_spike_must_exceed_twice_trailing_week_average_of_observed_days(report):
    visits_by_day = {1: 10, 2: 20, 3: None, 8: 31, 16: 99}
    result = report(
        "campaign_visit_spikes",
        offline_visits=[offline(*item) for item in visits_by_day.items()],
        campaign_dim=[campaign()],
    )
    expected = [(1, 10, None, False), (2, 20, 10.0, False), (8, 31, 15.0, True)]
    expected.append((16, 99, None, False))
    assert_rows_equal(
        result, [("offline", 1, aug(day), *rest) for day, *rest in expected]
    )


def test_top_deviations_break_ties_by_lowest_campaign_id_and_exclude_zero_gaps(report):
    gaps = {1: 0, 2: 3, 3: -3, 4: 9, 5: 1, 6: -1, 7: 1}
    result = report(
        "top_campaign_deviations",
        offline_visits=[
            offline(11, 10 + gap, campaign_id=cid) for cid, gap in gaps.items()
        ],
        online_visits=[online(11, 10, campaign_id=cid) for cid in gaps],
        campaign_dim=[campaign(cid, tenant_id=None) for cid in gaps],
    )
    ranked = enumerate([4, 2, 3, 5, 6], 1)
    assert_rows_equal(
        result,
        [
            (aug(5), None, rank, cid, 10 + gaps[cid], 10, gaps[cid])
            for rank, cid in ranked
        ],
    )


ADOPTION_TABLES = {
    "ad_delivery": [
        *(delivery(day, campaign_id=cid) for day in (5, 6) for cid in (1, 2, 404)),
        delivery(7, campaign_id=None),
        delivery(8, impressions=0),
    ],
    "adgroup_dim": [adgroup()],
    "campaign_dim": [
        campaign(1),
        *[campaign(2, account_id=2, tenant_id=None, business_line=2)] * 2,
    ],
    "account_rollout": [
        make_rollout(1, aug(6)),
        make_rollout(1, aug(20)),
        make_rollout(2, None),
    ],
}


def test_lag_profile_preserves_raw_bucket_values(report):
    visits_by_lag = {"7": 1, "07": 3, None: None}
    result = report(
        "exposure_lag_profile",
        offline_visits=[
            offline(5, n, lag_bucket_id=lag, visit_date="")
            for lag, n in visits_by_lag.items()
        ],
        online_visits=[offline(5, 0)] * 2,
    )
    assert_rows_equal(
        result.drop("exposure_type"),
        [
            ("offline", "7", 1, 1, 0.25, False),
            ("offline", "07", 1, 3, 0.75, True),
            ("offline", None, 1, 0, 0.0, False),
            ("online", "0", 2, 0, None, False),
        ],
    )


def test_feed_gap_groups_unknown_publishers_and_ends_weeks_on_sunday(report):
    result = report(
        "publisher_feed_gap",
        offline_visits=[
            offline(11, 3, publisher_id="007"),
            offline(12, 2, publisher_id="7"),
        ],
        online_visits=[online(5, 4, publisher_id=None, campaign_id=None)],
    )
    assert_rows_equal(
        result, [(aug(5), None, None, 3, 4, -0.25), (aug(12), 7, 1, 2, 0, None)]
    )


def test_attributed_ratio_can_exceed_one_and_is_null_without_true_visits(report):
    result = report(
        "attributed_to_true_ratio",
        visits=[
            make_visit(uid=None),
            make_visit(uid=None),
            make_visit(uid=None, country="ca"),
        ],
        offline_visits=[offline(5, 5, campaign_id=None)],
        online_visits=[online(6, 1)],
    )
    assert_rows_equal(
        result, [(aug(5), 2, 5, 0, 2.5, 0.0), (aug(6), 0, 0, 1, None, None)]
    )


def test_high_water_marks_ignore_malformed_dates(report):
    result = report(
        "source_high_water_marks",
        final_visits=[final(1), final(4), *[{"visit_date": "2024-8-9"}] * 2],
        visits=[make_visit(hour_local="2024-08-05 24")],
    )
    undated_counts = {
        "visits": 1,
        "online_visits": 0,
        "offline_visits": 0,
        "ad_delivery": 0,
    }
    expected_undated = [
        (name, None, None, 0, count) for name, count in undated_counts.items()
    ]
    assert_rows_equal(
        result, [("final_visits", aug(1), aug(4), 2, 2), *expected_undated]
    )


def test_arrival_delay_uses_calendar_days_and_can_be_negative(report):
    rows = [
        make_visit(5, 23, loaded_at=ts)
        for ts in (
            aug_datetime(4),
            aug_datetime(5, 23.9),
            aug_datetime(6),
            aug_datetime(6),
        )
    ]
    result = report("late_arrival_profile", visits=[*rows, make_visit(hour_local=None)])
    assert_rows_equal(
        result, [("visits", -1, 1, 0.25), ("visits", 0, 1, 0.5), ("visits", 1, 2, 1.0)]
    )


def test_orphan_audit_counts_references_and_distinct_keys(report):
    result = report(
        "orphan_key_audit",
        visits=[
            make_visit(pub_id=pub_ids) for pub_ids in ([1, None, 404, 404], [], None)
        ],
        online_visits=[online(publisher_id="007", adgroup_id=None)],
        campaign_dim=[campaign(), campaign()],
    )
    assert result.count() == 9
    assert_rows_equal(
        result.filter("refs > 0"),
        [
            ("visits", "pub_id", 4, 1, 2, 1),
            ("online_visits", "campaign_id", 1, 0, 0, 0),
            ("online_visits", "adgroup_id", 1, 1, 0, 0),
            ("online_visits", "publisher_id", 1, 0, 1, 1),
        ],
    )


def test_conflict_audit_reports_most_severe_conflict_per_campaign(report):
    code_override = {"business_type": 2}
    overrides = [
        {"tenant_id": None, **code_override},
        code_override,
        {"account_name": "A"},
        {},
    ]
    result = report(
        "campaign_conflict_audit",
        campaign_dim=[
            *map(campaign, [0, 1, 2, 3, 3, 4]),
            *(campaign(cid, **override) for cid, override in enumerate(overrides)),
        ],
        offline_visits=[offline(5, 5, campaign_id=3)],
    )
    expected = [(0, 2, "owner", 0, 0), (1, 2, "codes", 0, 0), (2, 2, "details", 0, 0)]
    assert_rows_equal(result, [*expected, (3, 3, "copy", 5, 10)])


def test_day_effects_fit_multiplicative_data_exactly(report):
    visits_by_campaign_day = {(1, 1): 1, (1, 2): 4, (2, 1): 3, (2, 2): 12, (2, 3): 0}
    rows = [
        offline(day, visits, campaign_id=cid)
        for (cid, day), visits in visits_by_campaign_day.items()
    ]
    assert_rows_equal(
        report("visit_day_effects", offline_visits=rows),
        [
            (1, aug(1), 1, 2.0, 0.5, 1.0),
            (1, aug(2), 4, 2.0, 2.0, 1.0),
            (2, aug(1), 3, 6.0, 0.5, 1.0),
            (2, aug(2), 12, 6.0, 2.0, 1.0),
        ],
    )


def test_campaign_factor_absorbs_gap_shared_across_publishers(report):
    result = report(
        "feed_gap_factors",
        offline_visits=[
            offline(5, n, publisher_id=pub_id) for pub_id, n in zip("abc", (10, 30, 5))
        ],
        online_visits=[online(6, 10, publisher_id=pub_id) for pub_id in "ab"],
    )
    publisher_factors = [
        ("publisher", "a", 1, 10, 10, 0.5),
        ("publisher", "b", 1, 30, 10, 1.5),
    ]
    assert_rows_equal(result, [("campaign", "1", 2, 40, 20, 2.0), *publisher_factors])


def test_calibration_fits_without_intercept_and_requires_online_visits(report):
    result = report(
        "feed_calibration_fit",
        offline_visits=[
            offline(1, 4),
            offline(2, 3),
            offline(3, 9),
            offline(1, 5, campaign_id=2),
        ],
        online_visits=[online(1, 1), online(2, 2), online(1, 0, campaign_id=2)],
        campaign_dim=[campaign(1), campaign(2, tenant_id=2)],
    )
    assert_rows_equal(result, [(1, 2, 2.0, 1.5), (2, 1, None, None)])


MULTI_PUBLISHER_VISITS = [
    make_visit(pub_id=[1, 1, 404]),
    make_visit(pub_id=[7, None]),
    make_visit(uid=None, pub_id=[1, 404]),
]


def test_visit_credit_is_split_among_known_publishers_across_duplicate_rows(report):
    expected = [("us", 1, 0, 2, 1, 1.5), ("us", 7, 1, 1, 0, 0.5)]
    assert_rows_equal(
        report("publisher_contribution", visits=MULTI_PUBLISHER_VISITS), expected
    )


def test_publisher_overlap_aggregates_across_countries(report):
    result = report(
        "publisher_overlap",
        visits=[*MULTI_PUBLISHER_VISITS, make_visit(country="ca", pub_id=[7])],
    )
    assert_rows_equal(result, [(1, 7, 1, 2, 2, 1 / 3)])


def test_ytd_spend_fans_out_on_duplicate_campaigns_but_not_duplicate_rollouts(report):
    days = date(2023, 12, 31), date(2024, 1, 1)
    result = report(
        "enrolled_account_spend",
        ad_delivery=[*(delivery(delivery_date=day) for day in days), delivery(5, -3)],
        campaign_dim=[
            campaign(),
            campaign(),
            campaign(2, account_id=2),
            campaign(3, account_id=3),
        ],
        account_rollout=[
            *(make_rollout(account_id, aug(1)) for account_id in (1, 1, 2, 4)),
            make_rollout(3, None),
        ],
    )
    assert_rows_equal(result, [(1, 20, days[1]), (2, 0, None)])
