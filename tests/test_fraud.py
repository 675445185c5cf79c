"""Tests for device fraud detection. All devices and their behaviour are synthetic."""

from __future__ import annotations

import random
import re

from footwatch.operators.fraud import clones, reports
from footwatch.operators.fraud.components import connected_components
from footwatch.plans import screening
from footwatch.plans.jobs import visit_fraud_screening
from footwatch.sources.folders import materialize
from tests.compare import assert_rows_equal, get_physical_plan
from tests.rows import PUBLISHERS, aug, make_visit


def make_trajectory(uid: str, day: int, places: str) -> list[dict]:
    return [
        make_visit(day, hour, uid=uid, poi_hash=place)
        for hour, place in enumerate(places)
    ]


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += [(node, node + 1) for node in range(1000, 1200)]
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(spark.createDataFrame(edges, "one int, other int"))
    assert_rows_equal(
        result_df, [(node, min(component)) for node, component in components.items()]
    )


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(100_000).selectExpr("id", "id + 1 AS next")
    assert_rows_equal(
        connected_components(edges_df).groupBy("root").count(), [(0, 100_001)]
    )


def test_clone_clusters_are_transitive_across_days_and_require_identical_nontrivial_trajectories(
    lake,
):
    trajectories = [
        *[("c", 1, "pqp"), ("b", 1, "pqp"), ("c", 2, "pqr"), ("a", 2, "pqr")],
        *[("longer", 1, "pqpq"), ("other day", 3, "pqp")],
        *[
            ("short 1", 4, "pq"),
            ("short 2", 4, "pq"),
            ("still 1", 4, "ppp"),
            ("still 2", 4, "ppp"),
        ],
    ]
    rows = [row for trajectory in trajectories for row in make_trajectory(*trajectory)]
    lake.add(visits=rows + rows[:1], publisher_dim=PUBLISHERS)
    assert_rows_equal(
        lake.run(reports.cloned_device_clusters), [(uid, "a", 3) for uid in "abc"]
    )


def test_roaming_requires_six_places_and_reports_earliest_peak_hour(lake):
    place_counts = {(2, 3): 6, (1, 20): 6, (1, 4): 5}
    rows = [
        make_visit(*day_hour, poi_hash=str(i))
        for day_hour, count in place_counts.items()
        for i in range(count)
    ]
    lake.add(visits=rows, publisher_dim=PUBLISHERS)
    assert_rows_equal(
        lake.run(reports.roaming_devices), [("u", 2, 12, 17, 6, "2024-08-01 20")]
    )


def test_detects_unflagged_employee_after_three_long_dwell_days(lake):
    trajectories = [make_trajectory("staff", day, "pppp") for day in (1, 2, 3)] + [
        make_trajectory("staff", 9, "p")
    ]
    trajectories += [make_trajectory("regular", day, "ppp") for day in range(1, 9)]
    lake.add(
        visits=[row for trajectory in trajectories for row in trajectory],
        publisher_dim=PUBLISHERS,
    )
    assert_rows_equal(
        lake.run(reports.unflagged_employees),
        [("staff", "p", 3, 4, 13, aug(1), aug(9))],
    )


def test_top_signal_matches_injected_fraud_and_shopper_scores_zero(lake):
    lake.add(
        visits=[
            *make_trajectory("shopper", 1, "pqr"),
            *make_trajectory("replayed", 2, "pqr"),
            *make_trajectory("replayed too", 2, "pqr"),
            *(make_visit(uid="roaming", poi_hash=place) for place in "abcdefghi"),
            *make_trajectory("sleepless", 3, "p" * 22),
            make_visit(uid="cross_border"),
            make_visit(uid="cross_border", poi_hash="q", country="ca"),
            make_visit(uid="stuffed", pub_id=list(range(50))),
        ],
        publisher_dim=PUBLISHERS,
    )
    scores = {row.uid: row for row in lake.run(reports.device_fraud_scores).collect()}
    shopper = scores.pop("shopper")
    assert (shopper.fraud_score, shopper.visits_at_risk, shopper.top_signal) == (
        0,
        0,
        None,
    )
    assert len(scores) == 6
    for uid, row in scores.items():
        assert row.top_signal == uid.split()[0]
        assert 0 < row.fraud_score < 1 and 0 < row.visits_at_risk < row.visits


def test_every_device_is_scored_on_all_its_true_visits(lake):
    rows = [
        make_visit(poi_hash=None),
        make_visit(poi_hash=""),
        make_visit(6),
        make_visit(6, country="ca"),
    ]
    rows += [
        make_visit(uid="abroad", country="fr"),
        make_visit(uid=""),
        make_visit(uid=None),
    ]
    scores_df = lake.add(visits=rows, publisher_dim=PUBLISHERS).run(
        reports.device_fraud_scores
    )
    assert_rows_equal(
        scores_df.select("uid", "visits", "fraud_score"),
        [("u", 4, 0.16), ("abroad", 0, 0.0)],
    )


def test_reclassified_visits_move_to_quarantine(lake, destination):
    lake.add(visits=make_trajectory("a", 1, "pqr"), publisher_dim=PUBLISHERS)
    assert_rows_equal(
        lake.run(visit_fraud_screening, destination), [("us", aug(1), 3, 0, 0, 0, 3)]
    )
    lake.add(visits=make_trajectory("b", 1, "pqr")).run(
        visit_fraud_screening, destination
    )
    stored_df = destination.snapshot("screened_visits").read()
    assert_rows_equal(
        stored_df.groupBy("store", "verdict").count(), [("quarantine", "cloned", 6)]
    )


def test_screening_deduplicates_without_extra_shuffle(lake, destination, monkeypatch):
    shuffle_keys = []

    def materialize_spy(df):
        shuffle_keys.extend(
            re.findall(r"Exchange hashpartitioning\((.*)\)", get_physical_plan(df))
        )
        return materialize(df)

    for module in (screening, clones):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    lake.add(visits=[make_visit()], publisher_dim=PUBLISHERS).run(
        visit_fraud_screening, destination
    )
    assert re.findall(r"(\w+)#", shuffle_keys[0]) == ["uid", "poi_hash", "visit_day"]
    assert not [key for key in shuffle_keys if "poi_hash#" in key and "hour#" in key]


def test_screening_keeps_visits_with_missing_keys_and_classifies_across_countries(
    lake, destination
):
    def in_canada(rows: list[dict]) -> list[dict]:
        return [{**row, "country": "ca"} for row in rows]

    def make_same_hour_visits(uid: str | None, places) -> list[dict]:
        return [make_visit(5, 23, uid=uid, poi_hash=place) for place in places]

    staff_rows = [
        row for day in (1, 2, 3) for row in make_trajectory("staff", day, "pppp")
    ]
    short_dwell_rows = [
        row for day in (1, 2, 3) for row in make_trajectory("regular", day, "ppp")
    ]
    five_place_rows = make_same_hour_visits("five", "abcde")
    missing_key_rows = (
        make_same_hour_visits(None, [*"abcdef", None])
        + make_same_hour_visits("", "abcdef")
        + make_same_hour_visits("staff", [None, ""])
    )
    rows_by_verdict = {
        "cloned": make_trajectory("a", 1, "pqr")
        + in_canada(make_trajectory("a", 1, "p") + make_trajectory("b", 1, "pqr")),
        "roaming": make_same_hour_visits("six", "abc")
        + in_canada(make_same_hour_visits("six", [*"def", None, ""])),
        "staff": staff_rows[::2]
        + in_canada(staff_rows[1::2])
        + make_trajectory("staff", 9, "p"),
        "cleared": short_dwell_rows
        + five_place_rows
        + in_canada(short_dwell_rows + five_place_rows)
        + make_same_hour_visits("five", [None, ""])
        + missing_key_rows,
    }
    rows = [row for verdict_rows in rows_by_verdict.values() for row in verdict_rows]
    lake.add(visits=rows * 2, publisher_dim=PUBLISHERS).run(
        visit_fraud_screening, destination
    )
    stored_df = destination.snapshot("screened_visits").read()
    hour_local_expr = "concat(visit_day, ' ', lpad(hour, 2, '0'))"
    assert_rows_equal(
        stored_df.selectExpr("uid", "poi_hash", "country", hour_local_expr, "verdict"),
        [
            (row["uid"], row["poi_hash"], row["country"], row["hour_local"], verdict)
            for verdict, verdict_rows in rows_by_verdict.items()
            for row in verdict_rows
        ],
    )
