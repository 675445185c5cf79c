"""Tests for the true visit, stay and publisher reports, using handwritten input rows."""

from __future__ import annotations

import random

import pytest

from footwatch.operators.visits import reports
from footwatch.statements import load_statement
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.rows import PUBLISHERS, aug, make_visit


@pytest.mark.parametrize(
    ("rows", "counts"),
    [
        ([make_visit(pub_id=[1, 2, 7])], [(1, 1, 1)]),
        ([make_visit(pub_id=[1]), make_visit(pub_id=[7], is_open=0)], [(1, 1, 0)]),
        ([make_visit(pub_id=[9, None, 404])], [(1, 0, 0)]),
        ([make_visit(5, 9), make_visit(5, 9), make_visit(5, 10)], [(2, 2, 0)]),
        (
            [
                make_visit(uid=None),
                make_visit(uid=None),
                make_visit(uid=""),
                make_visit(poi_hash=None),
            ],
            [(3, 3, 0)],
        ),
        (
            [
                make_visit(pub_id=None),
                make_visit(pub_id=[]),
                make_visit(pub_id=[404]),
                make_visit(proximity_mode=None),
            ],
            [],
        ),
    ],
    ids=[
        "both classes",
        "class of an invalid row",
        "no class",
        "two hours",
        "null ids",
        "invalid",
    ],
)
def test_true_visits_are_filtered_deduplicated_and_classified(lake, rows, counts):
    lake.add(visits=rows, publisher_dim=PUBLISHERS)
    assert_rows_equal(
        lake.run(reports.true_visits_daily).drop("country", "date"), counts
    )


def test_funnel_counts_rejected_row_under_first_failed_rule(lake):
    invalid_rows = [
        make_visit(is_employee=None, is_open=0),
        make_visit(is_open=0, proximity_mode="NA"),
        make_visit(proximity_mode="NA", pub_id=None),
        make_visit(pub_id=[404, 404]),
        make_visit(pub_id=[]),
    ]
    lake.add(
        visits=[
            *invalid_rows,
            make_visit(pub_id=[1, 1, 2]),
            make_visit(),
            make_visit(),
        ],
        publisher_dim=PUBLISHERS,
    )
    assert_rows_equal(
        lake.run(reports.visit_filter_funnel), [("us", aug(5), 8, 1, 1, 1, 2, 2, 1)]
    )


def test_stays_can_span_multiple_days(lake):
    hours = [0, 5, 6, *range(22, 50), 51, 71]
    lake.add(visits=[make_visit(5, hour) for hour in hours], publisher_dim=PUBLISHERS)
    assert_rows_equal(
        lake.run(reports.visit_stays).drop("country"),
        [(aug(5), 1, 1, 0), (aug(5), 2, 1, 1), (aug(5), 28, 1, 27), (aug(7), 1, 2, 0)],
    )


@pytest.mark.parametrize("listed", [130, 1025])
def test_publisher_reports_match_sql_for_large_publisher_sets(lake, listed):
    rng = random.Random(3)
    pub_id_lists = [
        rng.sample(range(listed), rng.choice([1, 2, 3, 70])) for _ in range(150)
    ]
    lake.add(
        visits=[
            make_visit(uid=str(i // 2), pub_id=pub_ids)
            for i, pub_ids in enumerate(pub_id_lists)
        ],
        publisher_dim=[
            {"publisher_id": pub_id, "is_data_partner": 0} for pub_id in range(listed)
        ],
    )
    for report in (reports.publisher_contribution, reports.publisher_overlap):
        assert_matches_sql(lake.run(report), lake.path, load_statement(report.__name__))


def test_place_spike_breaks_top_publisher_tie_by_lowest_id(lake):
    spike_rows = [
        make_visit(6, uid=str(i), pub_id=[7, 2] if i else [1]) for i in range(20)
    ]
    lake.add(visits=[make_visit(5), *spike_rows, *spike_rows], publisher_dim=PUBLISHERS)
    assert_rows_equal(
        lake.run(reports.place_visit_spikes), [("us", "p", aug(6), 20, 1.0, 2, 19)]
    )


def test_publisher_dropouts_are_reported_only_for_days_with_data(lake):
    baseline_rows = [
        make_visit(day, uid=str(i), pub_id=[1, 7]) for day in (1, 2) for i in range(20)
    ]
    half_volume_rows = [make_visit(4, uid=str(i), pub_id=[7]) for i in range(10)]
    lake.add(visits=baseline_rows + half_volume_rows, publisher_dim=PUBLISHERS)
    assert_rows_equal(
        lake.run(reports.publisher_dropouts), [("us", 1, aug(4), 0, 20.0)]
    )
