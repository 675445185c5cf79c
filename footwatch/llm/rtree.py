"""A packed R-tree over one batch of points, with a spatial self-join."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 8
_NODE_PAIR_BATCH_SIZE = 512


class BoundingBoxes(NamedTuple):
    """The bounding boxes of one tree level, with one row per node."""

    low: np.ndarray
    high: np.ndarray


Test = Callable[[BoundingBoxes, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class RTree:
    """An R-tree bulk-loaded top-down by splitting each node evenly along its widest axis.

    The first coordinate is a grouping key and is always the primary sort key.
    """

    def __init__(self, points: np.ndarray) -> None:
        positions = np.arange(len(points))
        self._order = positions
        node_size = FANOUT
        while node_size < len(points):
            node_size *= FANOUT
        while node_size > FANOUT:
            sorted_points = points[self._order]
            node_ids = positions // node_size
            low, high = _merge_boxes(
                BoundingBoxes(sorted_points, sorted_points), node_size
            )
            split_axes = 1 + (high - low)[:, 1:].argmax(axis=1)
            self._order = self._order[
                np.lexsort(
                    (
                        sorted_points[positions, split_axes[node_ids]],
                        sorted_points[:, 0],
                        node_ids,
                    )
                )
            ]
            node_size //= FANOUT

        sorted_points = points[self._order]
        self._levels = [BoundingBoxes(sorted_points, sorted_points)]
        while len(self._levels) == 1 or len(self._levels[-1].low) > 1:
            self._levels.append(_merge_boxes(self._levels[-1], FANOUT))

    def self_join(self, pair_filter: Test) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair of points that passes the filter at every level once, in bounded batches.

        ``pair_filter`` takes a level's boxes and candidate node pairs, and returns those to keep.
        """
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
        while stack:
            level, left, right = stack.pop()
            boxes = self._levels[level - 1]
            left = (left[:, None] * FANOUT + left_offsets).ravel()
            right = (right[:, None] * FANOUT + right_offsets).ravel()
            is_valid = (left < right + (level > 1)) & (right < len(boxes.low))
            left, right = pair_filter(boxes, left[is_valid], right[is_valid])
            if level == 1:
                yield self._order[left], self._order[right]
                continue
            for batch_start in range(0, len(left), _NODE_PAIR_BATCH_SIZE):
                batch_slice = slice(batch_start, batch_start + _NODE_PAIR_BATCH_SIZE)
                stack.append((level - 1, left[batch_slice], right[batch_slice]))


def _merge_boxes(boxes: BoundingBoxes, group_size: int) -> BoundingBoxes:
    starts = np.arange(0, len(boxes.low), group_size)
    return BoundingBoxes(
        np.minimum.reduceat(boxes.low, starts), np.maximum.reduceat(boxes.high, starts)
    )
