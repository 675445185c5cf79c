"""Multikey quicksort for byte strings.

Based on Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings" (1997), using
eight-byte keys and processing all unsorted partitions together in each vectorized pass.
"""

from __future__ import annotations

import numpy as np

from footwatch.llm.arrays import run_start_mask

KEY_BYTES = 8

# Entry n is the bitmask that keeps the first n bytes of a key, for n from 0 to 8.
_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * num_bytes) for num_bytes in range(9)], np.uint64
)


class ByteStrings:
    """Byte strings stored as slices of a shared buffer. Slices may overlap, as suffixes do."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        self.starts, self.sizes = starts, sizes
        self._keys = build_prefix_keys(data)

    def keys(self, indices: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Return the zero-padded eight-byte sort key at offset ``depth`` of each given string."""
        remaining_bytes = np.clip(self.sizes[indices] - depth, 0, KEY_BYTES)
        offsets = np.minimum(self.starts[indices] + depth, len(self._keys) - 1)
        return self._keys[offsets] & _PREFIX_MASKS[remaining_bytes]

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for each pair of strings."""
        max_lcp = np.minimum(self.sizes[left], self.sizes[right])
        lcp = np.zeros(len(left), np.int64)
        active_pairs, depth = np.arange(len(left)), 0
        while len(active_pairs):
            diff_bits = self.keys(left[active_pairs], depth) ^ self.keys(
                right[active_pairs], depth
            )
            depth += KEY_BYTES
            lcp[active_pairs] = depth - np.searchsorted(~_PREFIX_MASKS[::-1], diff_bits)
            active_pairs = active_pairs[
                (diff_bits == 0) & (max_lcp[active_pairs] > depth)
            ]
        return np.minimum(lcp, max_lcp)

    def sort(self, groups: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order and the LCP array (prefix length shared with the previous string).

        If ``groups`` is given, it must be ascending, and strings are sorted within each group only.
        """
        order = np.arange(len(self.starts))
        positions, depths = order.copy(), np.zeros(len(order), np.int64)
        keys = self.keys(order, 0)
        is_start = run_start_mask(depths if groups is None else groups)
        rng = np.random.default_rng(0)
        while len(positions):
            partition_starts = np.flatnonzero(is_start)
            partition_sizes = np.diff(partition_starts, append=len(positions))
            pivots = np.repeat(
                keys[partition_starts + rng.integers(partition_sizes)], partition_sizes
            )
            partition_ids = (
                np.repeat(3 * partition_starts, partition_sizes)
                + (keys >= pivots)
                + (keys > pivots)
            )
            permutation = np.argsort(partition_ids, kind="stable")
            order[positions] = indices = order[positions[permutation]]
            keys, depths, is_start = (
                keys[permutation],
                depths[permutation],
                run_start_mask(partition_ids[permutation]),
            )

            # Strings equal to the pivot advance to their next key. Exhausted strings are ordered
            # by length, because padding is indistinguishable from real zero bytes.
            is_active = ~(is_start & np.roll(is_start, -1))
            tied = np.flatnonzero(is_active & (keys == pivots))
            depths[tied] += KEY_BYTES
            lengths = np.minimum(self.sizes[indices[tied]], depths[tied] + 1)
            length_order = np.lexsort((lengths, np.cumsum(is_start[tied])))
            order[positions[tied]] = indices[tied] = indices[tied[length_order]]
            is_start[tied] |= run_start_mask(lengths[length_order])
            is_active[tied] = lengths[length_order] > depths[tied]
            keys[tied] = self.keys(indices[tied], depths[tied])
            positions, keys, depths, is_start = (
                v[is_active] for v in (positions, keys, depths, is_start)
            )

        lcp = np.zeros(len(order), np.int64)
        lcp[1:] = self.common_prefix(order[:-1], order[1:])
        return order, lcp


def build_prefix_keys(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset, including ``len(data)``, as big-endian integers."""
    padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=1)
