"""NumPy utilities for runs, ranges, fingerprints and winnowing."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_GOLDEN_INVERSE = pow(GOLDEN, -1, 1 << 64)
_RANGE_BATCH_SIZE = 1 << 14


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_start_indices(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the index at which its run of equal rows starts."""
    is_start = run_start_mask(*columns)
    return np.flatnonzero(is_start)[np.cumsum(is_start) - 1]


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range index and position, one entry per element."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(sizes) + sizes)[range_ids],
    )


def lookup_hashes(
    hashes: np.ndarray, sorted_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes in a small sorted array and return the indices of the matches in each."""
    bucket_mask = (1 << 18) - 1
    prefilter = np.zeros(bucket_mask + 1, bool)
    prefilter[sorted_hashes.view(np.int64) & bucket_mask] = True
    candidates = np.flatnonzero(prefilter[hashes.view(np.int64) & bucket_mask])
    positions = np.searchsorted(sorted_hashes, hashes[candidates]).clip(
        max=len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == hashes[candidates]
    return candidates[is_match], positions[is_match]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a 64-bit bijection where each output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + np.uint64(GOLDEN)
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``values[start:end]``.

    Ranges may overlap and should be in ascending order.
    """
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _RANGE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _RANGE_BATCH_SIZE)
        low, high = starts[batch].min(), ends[batch].max()
        begin = starts[batch] - low
        end = ends[batch] - low
        prefix_sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(
            _modular_powers(GOLDEN, high - low) * values[low:high], out=prefix_sums[1:]
        )
        polynomial = (prefix_sums[end] - prefix_sums[begin]) * _modular_powers(
            _GOLDEN_INVERSE, len(prefix_sums)
        )[begin]
        hashes[batch] = mix_hash64(
            polynomial + (end - begin).astype(np.uint64) * np.uint64(_FIRST)
        )
    return hashes


def winnow(
    hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the minimum hash in each sliding window, taking the leftmost on ties.

    Returns the selected positions and the first and last window that selected each. Selection
    depends only on a window's contents, so identical windows select the same offset.
    """
    position_mask = np.uint64(0xFFFFFFFF)
    window_mins = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        current_size += step
    first_window = np.flatnonzero(run_start_mask(window_mins))
    last_window = np.append(first_window, len(window_mins))[1:] - 1
    return (
        (window_mins[first_window] & position_mask).astype(np.int64),
        first_window,
        last_window,
    )


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group, sorted by group and start."""
    start_order = np.lexsort((starts, group_ids))
    end_order = np.lexsort((ends, group_ids))
    group_ids = group_ids[start_order]
    starts = starts[start_order]
    ends = ends[end_order]
    is_new_span = run_start_mask(group_ids)
    is_new_span[1:] |= starts[1:] > ends[:-1]
    return group_ids[is_new_span], starts[is_new_span], ends[np.roll(is_new_span, -1)]


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find array that maps each item to its component's smallest item."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _modular_powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2**64, starting at exponent 0."""

    def geometric_sequence(ratio: int, length: int) -> np.ndarray:
        factors = np.full(length, ratio, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    block_powers = geometric_sequence(pow(base, 512, 1 << 64), count // 512 + 1)
    return np.outer(block_powers, geometric_sequence(base, 512)).ravel()[:count]
