"""Tests for the models, using brute-force references, injected root causes and holdout accuracy."""

from __future__ import annotations

import math
import random
import statistics
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from footwatch.operators.attribution.reports import campaign_visit_spikes
from footwatch.operators.models import reports
from footwatch.operators.models.medians import exact_median
from footwatch.operators.models.shifts import segment_series
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.rows import (
    PUBLISHERS,
    adgroup,
    aug_datetime,
    aug,
    campaign,
    delivery,
    make_marker,
    online,
    make_rollout,
    make_visit,
)


@pytest.mark.parametrize("bin_width", [0.001, 0.5, 1000])
def test_median_is_exact_for_any_bin_width(spark, bin_width):
    rng = random.Random(7)
    groups = {
        size: [rng.choice([rng.gauss(0, 3), 0.25]) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 6, 200, 201)
    }
    groups[0] = [-40.0, -39.0, 50.0, 51.0]
    rows = [(key, value) for key, values in groups.items() for value in values]
    values_df = spark.createDataFrame(rows, "key int, number double")
    assert_rows_equal(
        exact_median(values_df, "key", col("number"), bin_width),
        [(key, statistics.median(values)) for key, values in groups.items()],
    )


def brute_force_segments(
    values: list[int], min_days: int, start: int = 0
) -> list[tuple]:
    def mean(segment):
        return Fraction(sum(segment), len(segment))

    def squared_error(split):
        segments = [
            (segment, mean(segment)) for segment in (values[:split], values[split:])
        ]
        return sum(
            (value - segment_mean) ** 2
            for segment, segment_mean in segments
            for value in segment
        )

    split = min(
        range(min_days, len(values) - min_days + 1), key=squared_error, default=None
    )
    if split is not None:
        lower_mean, higher_mean = sorted([mean(values[:split]), mean(values[split:])])
        if higher_mean > 0 and 2 * higher_mean > 3 * lower_mean:
            left_segments = brute_force_segments(values[:split], min_days, start)
            return left_segments + brute_force_segments(
                values[split:], min_days, start + split
            )
    return [(start, start + len(values), float(mean(values)))]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([-2, 0, 2, 3, 9, 2**60, 2**60 + 1]), min_size=1, max_size=16
    )
)
def test_segments_match_brute_force(values):
    assert segment_series(values, 2, Fraction(3, 2)) == brute_force_segments(values, 2)


def test_level_shifts_match_brute_force(spark, varied_folder):
    series_sql = """
        SELECT campaign_id, list(visit_date ORDER BY visit_date), list(visits ORDER BY visit_date)
        FROM (
            SELECT campaign_id, visit_date, coalesce(sum(visit), 0)::BIGINT AS visits FROM counted
            WHERE feed = 'offline' AND campaign_id IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL"""
    expected = [
        (campaign_id, days[start], days[stop - 1], stop - start, mean)
        for campaign_id, days, values in fetch_sql_rows(varied_folder, series_sql)
        for start, stop, mean in brute_force_segments(values, 7)
    ]
    assert_rows_equal(reports.campaign_level_shifts(spark, varied_folder), expected)


ONLINE_DAILY_VISITS_SQL = """
    SELECT campaign_id, visit_date, coalesce(sum(visit), 0) AS visits FROM counted
    WHERE feed = 'online' AND campaign_id IS NOT NULL GROUP BY ALL"""


def test_forecast_beats_campaign_mean_baseline(spark, varied_folder):
    active_campaigns_sql = f"""
        SELECT campaign_id, avg(visits) FROM ({ONLINE_DAILY_VISITS_SQL}) WHERE visit_date <= '2024-08-24'
        GROUP BY ALL HAVING count(*) >= 14 AND max(visit_date) >= '2024-08-18'"""
    campaign_means = dict(fetch_sql_rows(varied_folder, active_campaigns_sql))
    actuals = {
        row[:2]: row[2]
        for row in fetch_sql_rows(varied_folder, ONLINE_DAILY_VISITS_SQL)
    }
    forecast_df = reports.campaign_visit_forecast(spark, varied_folder)
    keys = [
        (campaign_id, aug(day))
        for campaign_id in campaign_means
        for day in range(25, 32)
    ]
    assert_rows_equal(
        forecast_df.drop("predicted"), [(*key, actuals.get(key)) for key in keys]
    )

    rows = forecast_df.collect()
    assert all(0 <= row.predicted < math.inf for row in rows)
    observed_rows = [row for row in rows if row.actual is not None]
    total_abs_error = sum(abs(row.actual - row.predicted) for row in observed_rows)
    assert total_abs_error <= sum(
        abs(row.actual - campaign_means[row.campaign_id]) for row in observed_rows
    )


def test_expected_visits_model_beats_global_rate_baseline(spark, varied_folder):
    query = """
        SELECT adgroup_id, visit_date, impressions, actual
        FROM (
            SELECT adgroup_id, delivery_date AS visit_date, sum(ad_impression) AS impressions
            FROM monitored GROUP BY ALL
        ) JOIN (
            SELECT adgroup_id, visit_date, coalesce(sum(visit), 0) AS actual
            FROM counted WHERE feed = 'online' GROUP BY ALL
        ) USING (adgroup_id, visit_date)"""
    examples = fetch_sql_rows(varied_folder, query)
    train_rows = [row for row in examples if row[1] <= aug(15)]
    global_rate = sum(row[3] for row in train_rows) / sum(row[2] for row in train_rows)
    predictions_df = reports.expected_visits_model(spark, varied_folder)
    assert_rows_equal(
        predictions_df.drop("expected"), [row for row in examples if row[1] > aug(15)]
    )

    rows = predictions_df.collect()
    assert all(0 <= row.expected < math.inf for row in rows)
    total_abs_error = sum(abs(row.actual - row.expected) for row in rows)
    assert total_abs_error <= sum(
        abs(row.actual - row.impressions * global_rate) for row in rows
    )


def test_future_visits_do_not_leak_into_predictions(lake):
    def get_predictions():
        forecast_df = lake.run(reports.campaign_visit_forecast).select(
            "visit_date", "predicted"
        )
        return forecast_df.union(
            lake.run(reports.expected_visits_model).select("visit_date", "expected")
        )

    days = range(1, 32)
    lake.add(
        online_visits=[online(day, day) for day in days],
        ad_delivery=map(delivery, days),
    )
    lake.add(adgroup_dim=[adgroup()])
    predictions_before = get_predictions().collect()
    assert len(predictions_before) == 7 + 16
    lake.add(online_visits=[online(day, 1000) for day in range(25, 32)])
    assert_rows_equal(get_predictions(), predictions_before)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_pos = labels.sum()
    num_neg = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_employee_classifier_auc_is_comparable_to_hour_count_baseline(spark, data_dir):
    data_path = str(data_dir / "sf0.01")
    query = """
        SELECT uid, poi_hash, max(if(is_employee = 1, 1, 0)), count(DISTINCT hour_local)
        FROM hour_texts WHERE visit_day >= '2024-08-01' AND uid <> '' AND poi_hash <> ''
        GROUP BY ALL"""
    labels_pdf = pd.DataFrame(
        fetch_sql_rows(data_path, query), columns=["uid", "poi_hash", "label", "hours"]
    )
    scores_pdf = reports.employee_classifier(spark, data_path).toPandas()
    joined_pdf = scores_pdf.merge(labels_pdf)
    assert (
        len(joined_pdf) == len(scores_pdf) == len(labels_pdf)
        and joined_pdf.score.between(0, 1).all()
    )
    baseline_auc = compute_roc_auc(joined_pdf.label, joined_pdf.hours)
    assert compute_roc_auc(joined_pdf.label, joined_pdf.score) >= baseline_auc - 0.02


@pytest.mark.parametrize("flag", [1, 0], ids=["trained", "no staff to learn from"])
def test_employee_label_does_not_leak_into_score(lake, flag):
    def make_work_shift(uid, day, is_employee):
        return [
            make_visit(day, hour, uid=uid, is_employee=is_employee)
            for hour in range(9, 17)
        ]

    july_rows = [*make_work_shift("staff", -5, flag), make_visit(-5, uid="shopper")]
    august_rows = [
        *make_work_shift("flagged", 5, 1),
        *make_work_shift("unflagged", 5, None),
        make_visit(5, uid="shopper"),
    ]
    scores_df = lake.add(visits=july_rows + august_rows).run(
        reports.employee_classifier
    )
    scores = dict(scores_df.select("uid", "score").collect())
    assert scores["flagged"] == scores["unflagged"] > scores["shopper"]


def test_daypart_clusters_converge_and_beat_peak_hour_baseline(spark, varied_folder):
    query = """
        SELECT poi_hash, list(right(hour_local, 2)::INT) FROM true_visits
        WHERE poi_hash IS NOT NULL GROUP BY ALL HAVING count(*) >= 20"""
    hours_by_place = dict(fetch_sql_rows(varied_folder, query))
    places_pdf = reports.place_daypart_clusters(spark, varied_folder).toPandas()
    assert dict(zip(places_pdf.poi_hash, places_pdf.visits)) == {
        place: len(hours) for place, hours in hours_by_place.items()
    }
    assert places_pdf.cluster.between(0, 4).all()

    hourly_counts = np.array(
        [
            np.bincount(hours_by_place[place], minlength=24)
            for place in places_pdf.poi_hash
        ]
    )
    profiles_pdf = pd.DataFrame(
        hourly_counts / hourly_counts.sum(axis=1, keepdims=True)
    )

    def compute_centroid_distances(assignments: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            profiles_pdf - profiles_pdf.groupby(assignments).transform("mean"), axis=1
        )

    assigned_distances = compute_centroid_distances(places_pdf.cluster.to_numpy())
    assert np.allclose(places_pdf.distance, assigned_distances)
    centroids = profiles_pdf.groupby(places_pdf.cluster).mean().to_numpy()
    nearest_distances = np.linalg.norm(
        profiles_pdf.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.99
    assert (assigned_distances**2).sum() <= (
        compute_centroid_distances(hourly_counts.argmax(axis=1) // 5) ** 2
    ).sum() + 1e-12


def test_identical_places_form_single_cluster(lake):
    rows = [
        make_visit(day, hour, poi_hash=place)
        for place in "pqrstuv"
        for day in range(7)
        for hour in (9, 10, 11)
    ]
    clusters_df = lake.add(visits=rows, publisher_dim=PUBLISHERS).run(
        reports.place_daypart_clusters
    )
    assert_rows_equal(
        clusters_df.select(count_distinct("cluster"), F.max("distance")), [(1, 0.0)]
    )


def with_offline_keys(online_rows: list[dict]) -> dict[str, list[dict]]:
    """Pair online rows with null-visit offline rows so their keys appear in the feed comparison."""
    offline_rows = [
        {**row, "exposure_type": "AD_IMPRESSION", "visit": None} for row in online_rows
    ]
    return {"online_visits": online_rows, "offline_visits": offline_rows}


def test_root_causes_cover_exactly_the_flagged_spikes(spark, varied_folder):
    spike_cols = ["feed", "campaign_id", "visit_date", "visits", "baseline"]
    flagged_df = campaign_visit_spikes(spark, varied_folder).where("is_spike")
    top_causes_df = reports.spike_root_causes(spark, varied_folder).where(
        "cause_rank = 1"
    )
    top_causes_df = top_causes_df.where("cause <> 'repeated_lookup'")
    assert_rows_equal(
        top_causes_df.select(spike_cols), flagged_df.select(spike_cols).collect()
    )


def test_each_injected_root_cause_ranks_first(lake):
    """Each campaign has a flat week followed by a spike with a different root cause."""
    causes = [
        "rerun",
        "late_load",
        "publisher",
        "delivery",
        "rollout",
        "scaling",
        "unexplained",
    ]
    campaign_ids = {cause: index for index, cause in enumerate(causes)}

    def make_daily_rows(cause: str, day: int, visits: int, **overrides) -> list[dict]:
        return [
            online(
                day,
                visits,
                campaign_id=campaign_ids[cause],
                publisher_id=publisher_id,
                **overrides,
            )
            for publisher_id in "1279"
        ]

    spike_overrides = {
        "rerun": make_daily_rows("rerun", 8, 10) * 3,
        "late_load": make_daily_rows("late_load", 8, 10)
        + make_daily_rows("late_load", 8, 20, loaded_at=aug_datetime(15)),
        "publisher": [
            *make_daily_rows("publisher", 8, 10),
            online(8, 80, campaign_id=campaign_ids["publisher"]),
        ],
        "unexplained": [
            row
            for lag in "012"
            for row in make_daily_rows("unexplained", 8, 10, lag_bucket_id=lag)
        ],
    }
    baseline_rows = [
        row
        for cause in causes
        for day in range(1, 8)
        for row in make_daily_rows(cause, day, 10)
    ]
    spike_rows = [
        row
        for cause in causes
        for row in spike_overrides.get(cause, make_daily_rows(cause, 8, 30))
    ]
    background_rows = [online(day, 100_000, campaign_id=99) for day in range(1, 9)]
    lake.add(
        **with_offline_keys(baseline_rows + spike_rows + background_rows),
        ad_delivery=[
            delivery(*args, campaign_id=campaign_ids["delivery"])
            for args in [(7, 10), (8, 30)]
        ],
        campaign_dim=[
            campaign(campaign_id, account_id=campaign_id)
            for campaign_id in (*campaign_ids.values(), campaign_ids["scaling"])
        ],
        account_rollout=[make_rollout(campaign_ids["rollout"], aug(8))],
        status_log=[make_marker("online", day) for day in range(1, 9)],
        publisher_dim=PUBLISHERS,
    )
    causes_df = lake.run(reports.spike_root_causes).where(
        "cause_rank = 1 OR cause = 'repeated_lookup'"
    )
    expected = [
        *((*item, 1) for item in campaign_ids.items()),
        ("repeated_lookup", campaign_ids["scaling"], 2),
    ]
    assert_rows_equal(causes_df.select("cause", "campaign_id", "cause_rank"), expected)


def test_publisher_is_not_a_root_cause_when_one_publisher_dominates_each_day(lake):
    rows = [online(day, 10, publisher_id=str(day)) for day in range(1, 8)]
    rows.append(online(8, 50, publisher_id="8"))
    lake.add(**with_offline_keys(rows), campaign_dim=[campaign()])
    causes_df = lake.run(reports.spike_root_causes)
    assert not causes_df.isEmpty() and causes_df.where("cause = 'publisher'").isEmpty()


def test_outage_recovery_ranks_feed_wide_cause_first(lake):
    rows = [
        online(day, visits, campaign_id=campaign_id)
        for campaign_id in (1, 2)
        for day, visits in [(7, 1), (8, 9)]
    ]
    lake.add(
        **with_offline_keys(rows),
        campaign_dim=[campaign()],
        status_log=[make_marker("online", 8)],
    )
    causes_df = lake.run(reports.spike_root_causes).select("cause_rank", "cause")
    assert_rows_equal(causes_df, [(1, "feed_wide"), (2, "outage"), (3, "scaling")])
