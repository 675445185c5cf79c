"""Tests for embedding deduplication, checked against the full cosine similarity matrix."""

from __future__ import annotations

import numpy as np
import pytest

from footwatch.llm.covertree import CoverTree, chord_distance, pairwise_cosines
from footwatch.llm.embedding_dedup import find_embedding_components
from tests.llm.corpora import with_clashing_columns


def make_embeddings(spark, rows, element_type="float"):
    df = spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>, label int"
    )
    return with_clashing_columns(df.coalesce(3))


def make_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    """Generate clustered vectors: some identical, some very close and some near the threshold."""
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(12, dimensions))[rng.zipf(1.5, count) % 12]
    noise_scale = rng.choice([0, 0.01, 0.1, 0.16, 1], (count, 1))
    return (
        (centres + noise_scale * rng.normal(size=centres.shape))
        .astype(np.float32)
        .astype(float)
    )


def test_cover_tree_levels_are_nested_and_radii_halve():
    points = make_clustered_vectors(400, 5)
    levels = CoverTree(points, finest=0.05).levels
    for depth, (parent_level, child_level) in enumerate(zip(levels, levels[1:])):
        assert set(parent_level.centres) <= set(child_level.centres)
        assert parent_level.radii.max() <= 2 / 2**depth + 1e-9
        assert (
            parent_level.node_of
            == parent_level.node_of[child_level.centres[child_level.node_of]]
        ).all()
    sibling_distances = chord_distance(
        pairwise_cosines(points[levels[1].centres], points[levels[1].centres])
    )
    assert (sibling_distances[~np.eye(len(sibling_distances), dtype=bool)] > 1).all()


@pytest.mark.parametrize(("dimensions", "slice_rows"), [(3, 40), (24, 60), (24, 1024)])
def test_edge_counts_and_components_match_brute_force(spark, dimensions, slice_rows):
    vectors = make_clustered_vectors(700, dimensions)
    labels = np.arange(700) % 5 // 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = np.arange(700)
    while (roots != (next_roots := np.where(adjacency, roots, 700).min(axis=1))).any():
        roots = next_roots

    rows = list(zip(range(700), vectors.tolist(), labels.tolist()))
    result_df = find_embedding_components(
        make_embeddings(spark, rows), slice_rows=slice_rows
    )
    expected = zip(
        range(700), adjacency.sum(axis=1) - 1, roots, roots == np.arange(700)
    )
    assert result_df.orderBy("vec_id").collect() == list(expected)


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        (10 * copy + i, vector, 1)
        for copy in (1, 2)
        for i, vector in enumerate(invalid_vectors)
    ]
    rows += [(1, [1.0, 1.0], None), (2, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    rows += [(3, [1.0, 1.0], 1), (4, [1.0, 1.0], 2), (5, [1.0, 1.0, 0.0], 1)]
    actual = find_embedding_components(make_embeddings(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert all(row[1:] == (0, row.vec_id, True) for row in actual)


def test_matches_threshold_ties_extreme_norms_and_duplicate_rows(spark):
    rows = [(1, [7.0, 1.0, 0.0], 1), (2, [7.0, 0.0, 1.0], 1)]
    rows += [
        (3, [1e300, 1e300], 1),
        (4, [1e-300, 1e-300], 1),
        (5, [1.0], 1),
        (5, [1.0], 1),
    ]
    actual = (
        find_embedding_components(make_embeddings(spark, rows, "double"))
        .orderBy("vec_id")
        .collect()
    )
    assert [row[1:3] for row in actual] == [
        (1, 1),
        (1, 1),
        (1, 3),
        (1, 3),
        (1, 5),
        (1, 5),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_components(make_embeddings(spark, [])).collect() == []
