"""Cover trees over normalized vectors, with a dual-tree cosine similarity join.

The metric is the chord distance between unit vectors, sqrt(2 - 2 * cosine), which satisfies the
triangle inequality. The structure follows Beygelzimer, Kakade and Langford, "Cover Trees for
Nearest Neighbor" (2006).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Exceeds the floating-point error in a distance. Bounds only accept or prune beyond this margin.
DISTANCE_TOLERANCE = 1e-6

_CANDIDATE_BATCH_SIZE = 128


class TreeLevel(NamedTuple):
    """One tree level: each node's centre point index and radius, and each point's node index."""

    centres: np.ndarray
    radii: np.ndarray
    node_of: np.ndarray


class NodeMatches(NamedTuple):
    """Matched node pairs. Every point in ``left[i]`` matches every point in ``right[i]``."""

    left_level: TreeLevel
    left: np.ndarray
    right_level: TreeLevel
    right: np.ndarray


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def pairwise_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity of every row of ``left`` with every row of ``right``."""
    sq_norm_products = np.outer(
        np.einsum("ij,ij->i", left, left), np.einsum("ij,ij->i", right, right)
    )
    return left @ right.T / np.sqrt(sq_norm_products, out=sq_norm_products)


class CoverTree:
    """A hierarchy of epsilon-nets whose radius halves at each level until it reaches ``finest``.

    A centre remains a centre at all lower levels (nesting), a child lies within its parent's radius
    (covering), and sibling centres are further apart than their level's radius (separation). The
    leaf level has one node per point.
    """

    def __init__(self, points: np.ndarray, finest: float) -> None:
        self.points = points
        self._units = points / np.linalg.norm(points, axis=1, keepdims=True)
        point_indices = np.arange(len(points))
        radius = 2.0
        self.levels = [self._level(np.zeros_like(point_indices))]
        while radius > max(finest, 2**-10) and len(self.levels[-1].centres) < len(
            points
        ):
            radius /= 2
            self.levels.append(self._level(self._refine(self.levels[-1], radius)))
        if len(self.levels[-1].centres) < len(points):
            self.levels.append(self._level(point_indices))

    def matches(self, other: CoverTree, min_cosine: float) -> Iterator[NodeMatches]:
        """Yield node matches covering each point pair with similarity >= ``min_cosine`` once.

        Uses a dual-tree traversal. A node pair is pruned if its distance lower bound exceeds the
        threshold, and accepted as a whole if its upper bound is within it. A self-join returns each
        pair in both orders and matches each point with itself.
        """
        max_distance = chord_distance(min_cosine)
        max_depth = max(len(self.levels), len(other.levels))
        left = np.zeros(1, np.int64)
        right = np.zeros(1, np.int64)
        undecided = np.ones((1, 1), bool)
        left_level = self.levels[0]
        right_level = other.levels[0]
        for depth in range(max_depth):
            left_level, left, rows = _expand_children(
                left_level, left, self.levels[: depth + 1][-1]
            )
            right_level, right, columns = _expand_children(
                right_level, right, other.levels[: depth + 1][-1]
            )
            undecided = undecided[rows][:, columns]
            cosines = pairwise_cosines(
                self.points[left_level.centres[left]],
                other.points[right_level.centres[right]],
            )
            if depth == max_depth - 1:
                matched = (cosines >= min_cosine) | (
                    (left[:, None] == right) & (other is self)
                )
                matched &= undecided
            else:
                distance = chord_distance(cosines)
                radius_sum = np.add.outer(
                    left_level.radii[left] + DISTANCE_TOLERANCE,
                    right_level.radii[right],
                )
                matched = undecided & (distance + radius_sum <= max_distance)
                undecided &= ~matched & (distance - radius_sum <= max_distance)
            rows, columns = np.nonzero(matched)
            yield NodeMatches(left_level, left[rows], right_level, right[columns])
            rows = undecided.any(axis=1)
            columns = undecided.any(axis=0)
            left = left[rows]
            right = right[columns]
            undecided = undecided[rows][:, columns]

    def _refine(self, parent_level: TreeLevel, radius: float) -> np.ndarray:
        """Assign each point to a centre within ``radius`` that belongs to the same parent node."""
        centre_of = parent_level.centres[parent_level.node_of]
        uncovered = np.flatnonzero(self._distances(centre_of) > radius)
        while len(uncovered):
            candidates = uncovered[:_CANDIDATE_BATCH_SIZE]
            in_radius = (
                self._units[uncovered] @ self._units[candidates].T >= 1 - radius**2 / 2
            )
            in_radius &= (
                parent_level.node_of[uncovered, None]
                == parent_level.node_of[candidates]
            )
            is_new_centre = ~np.tril(in_radius[: len(candidates)], -1).any(axis=1)
            in_radius = in_radius[:, is_new_centre]
            is_covered = in_radius.any(axis=1)
            centre_of[uncovered[is_covered]] = candidates[is_new_centre][
                in_radius[is_covered].argmax(axis=1)
            ]
            uncovered = uncovered[~is_covered]
        return centre_of

    def _level(self, centre_of: np.ndarray) -> TreeLevel:
        centres, node_of = np.unique(centre_of, return_inverse=True)
        radii = np.zeros(len(centres))
        np.maximum.at(radii, node_of, self._distances(centre_of))
        return TreeLevel(centres, radii, node_of)

    def _distances(self, centre_of: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self._units - self._units[centre_of], axis=1)


def _expand_children(
    parent_level: TreeLevel, nodes: np.ndarray, child_level: TreeLevel
) -> tuple[TreeLevel, np.ndarray, np.ndarray]:
    """Return the child level, the children of ``nodes``, and their parents' indices in it.

    The parent indices are positions in ``nodes``, not node numbers in ``parent_level``.
    """
    positions = np.full(len(parent_level.centres), -1)
    positions[nodes] = np.arange(len(nodes))
    parents = positions[parent_level.node_of[child_level.centres]]
    return child_level, np.flatnonzero(parents >= 0), parents[parents >= 0]
