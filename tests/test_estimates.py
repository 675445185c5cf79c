"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

from __future__ import annotations

import math

from footwatch.operators.attribution.reports import approx_deviation_quantiles
from footwatch.operators.visits import reports
from footwatch.plans.jobs import approx_rolling_reach
from tests.compare import fetch_sql_rows


def by_key(rows, num_key_cols: int) -> dict[tuple, tuple]:
    values_by_key = {
        tuple(row[:num_key_cols]): tuple(row[num_key_cols:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def pair_estimates_with_exact(
    result_df, data_path: str, query: str, num_key_cols: int
) -> list[tuple[tuple, tuple]]:
    """Return (estimated, exact) values per key, asserting that the key sets are equal and non-empty."""
    estimated = by_key(result_df.collect(), num_key_cols)
    exact = by_key(fetch_sql_rows(data_path, query), num_key_cols)
    assert exact and estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def is_within_tolerance(
    estimate: int, exact: int, rel_tol: float, abs_tol: int = 2
) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def is_quantile(estimate: float, values: list[float], probability: float) -> bool:
    count = len(values)
    ranks = math.floor((probability - 0.01) * count), math.ceil(
        (probability + 0.01) * count
    )
    lower_bound, upper_bound = (
        sorted(values)[min(max(rank, 1), count) - 1] for rank in ranks
    )
    return lower_bound <= estimate <= upper_bound


def test_unique_visitors(spark, varied_folder):
    exact_sql = """
        SELECT ['place', 'week', '', 'country'][grouping(week, poi_hash) + 1],
            country, week, poi_hash, count(DISTINCT uid)
        FROM (SELECT *, date_trunc('week', visit_day)::DATE AS week FROM identified_sightings)
        GROUP BY country, ROLLUP (week, poi_hash)"""
    result_df = reports.approx_unique_visitors(spark, varied_folder)
    for (estimate,), (exact,) in pair_estimates_with_exact(
        result_df, varied_folder, exact_sql, 4
    ):
        assert is_within_tolerance(estimate, exact, 0.05)


def test_rolling_reach(spark, varied_folder):
    exact_sql = """
        WITH seen AS (SELECT DISTINCT country, visit_day, uid FROM sightings WHERE uid <> '')
        SELECT d.country, d.visit_day,
            count(DISTINCT uid) FILTER (d.visit_day = s.visit_day),
            count(DISTINCT uid) FILTER (d.visit_day - s.visit_day < 7), count(DISTINCT uid)
        FROM (SELECT DISTINCT country, visit_day FROM seen) d
        JOIN seen s ON s.country = d.country AND d.visit_day - s.visit_day BETWEEN 0 AND 30
        GROUP BY ALL"""
    result_df = approx_rolling_reach(spark, varied_folder)
    for estimates, exact_values in pair_estimates_with_exact(
        result_df, varied_folder, exact_sql, 2
    ):
        assert all(
            is_within_tolerance(*pair, 0.05)
            for pair in zip(estimates, exact_values, strict=True)
        )


def test_class_audience_overlap(spark, varied_folder):
    exact_sql = """
        SELECT country, date_trunc('week', visit_day)::DATE,
            count(DISTINCT uid) FILTER (is_data_partner = 0),
            count(DISTINCT uid) FILTER (is_data_partner = 1), count(DISTINCT uid)
        FROM sightings WHERE uid <> '' AND is_data_partner IN (0, 1) GROUP BY ALL"""
    result_df = reports.approx_class_audience_overlap(spark, varied_folder)
    for (*sizes, overlap), (ap, dp, union_size) in pair_estimates_with_exact(
        result_df, varied_folder, exact_sql, 2
    ):
        assert all(
            is_within_tolerance(*pair, 0.04)
            for pair in zip(sizes, (ap, dp, union_size), strict=True)
        )
        assert overlap >= 0 and abs(overlap - (ap + dp - union_size)) <= max(
            0.08 * union_size, 4
        )


def test_heavy_hitters(spark, varied_folder):
    exact_sql = """
        SELECT kind, item, count(*), sum(count(*)) OVER (PARTITION BY kind)
        FROM (
            SELECT 'device' AS kind, uid AS item FROM visits
            UNION ALL SELECT 'place', poi_hash FROM visits
            UNION ALL SELECT 'publisher', unnest(pub_id)::VARCHAR FROM visits
        ) WHERE item IS NOT NULL GROUP BY kind, item"""
    exact = by_key(fetch_sql_rows(varied_folder, exact_sql), 2)
    estimated = by_key(reports.approx_heavy_hitters(spark, varied_folder).collect(), 2)
    assert {key for key, (count, total) in exact.items() if count >= 0.005 * total} <= {
        *estimated
    }
    for key, (estimate,) in estimated.items():
        count, total = exact[key]
        assert count >= 0.004 * total and abs(estimate - count) <= 0.001 * total


def test_deviation_quantiles(spark, varied_folder):
    exact_sql = """
        SELECT visit_date, list((coalesce(f.visits, 0) - n.visits) / n.visits)
        FROM feed_sums f JOIN feed_sums n USING (visit_date, campaign_id, adgroup_id)
        WHERE f.feed = 'offline' AND n.feed = 'online' AND n.visits > 0 GROUP BY ALL"""
    result_df = approx_deviation_quantiles(spark, varied_folder)
    for (count, *quantiles), (values,) in pair_estimates_with_exact(
        result_df, varied_folder, exact_sql, 1
    ):
        assert count == len(values)
        for estimate, probability in zip(quantiles, (0.05, 0.5, 0.95), strict=True):
            assert is_quantile(estimate, values, probability)
