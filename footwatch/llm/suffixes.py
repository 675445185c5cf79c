"""Storage, serialization and comparison of sparse suffix array entries within a single task.

A *window* is a substring of the minimum repeat length. Each window selects one position, its
*anchor*, based only on its content, so adjacent windows usually share an anchor. Only suffixes
that start at an anchor are sorted. Each is shuffled with its *context*, the bytes of all windows
that selected it, so equal windows are co-located and can be compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from footwatch.llm.arrays import (
    GOLDEN,
    expand_ranges,
    hash_ranges,
    merge_spans,
    run_start_indices,
    run_start_mask,
    winnow,
)
from footwatch.llm.multikey import KEY_BYTES, ByteStrings, build_prefix_keys

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]

_WINDOW_BATCH_SIZE = 1 << 18


class Suffixes(NamedTuple):
    """Columnar batch of contexts ``data[begin:begin + size]``, at offset ``start`` in ``doc``.

    Each suffix starts ``anchor`` bytes into its context. ``bucket`` is its destination bucket.
    """

    data: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    bucket: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Suffixes:
        return Suffixes(self.data, *(column[rows] for column in self[1:]))

    def bytes_from(self, offset: np.ndarray | int, width: int) -> np.ndarray:
        """Return a matrix of ``width`` bytes per context from ``offset``. May read past its end."""
        if (self.begin + offset).max(initial=0) + width <= len(self.data):
            return sliding_window_view(self.data, width)[self.begin + offset]
        return self._replace(data=np.pad(self.data, (0, width))).bytes_from(
            offset, width
        )

    def pack(self) -> bytes:
        """Serialize these suffixes to a compressed block, omitting unreferenced buffer bytes."""
        width = self.size.max(initial=1)
        contexts = self.bytes_from(0, width)[np.arange(width) < self.size[:, None]]
        # Split the integers into byte planes: most planes are all zeros and compress well.
        planes = np.column_stack(self[2:]).astype("<i8").view(np.uint8).T
        body = planes.tobytes() + contexts.tobytes()
        header = np.array([len(self.size), len(body)], "<i8").tobytes()
        return header + pa.compress(body, "zstd", asbytes=True)

    @staticmethod
    def unpack(block: bytes) -> Suffixes:
        count, body_size = np.frombuffer(block, "<i8", 2).tolist()
        body = np.frombuffer(
            pa.decompress(block[16:], body_size, "zstd", asbytes=True), np.uint8
        )
        n_planes = 8 * len(Suffixes._fields[2:])
        size, *rest = (
            body[: n_planes * count].reshape(n_planes, count).T.copy().view("<i8").T
        )
        return Suffixes(body[n_planes * count :], np.cumsum(size) - size, size, *rest)

    @staticmethod
    def concatenate(parts: Sequence[Suffixes]) -> Suffixes:
        """Concatenate ``parts`` into one buffer, with trailing padding for :meth:`bytes_from`."""
        padding = np.zeros(max(part.size.max(initial=0) for part in parts), np.uint8)
        parts = [*parts, parts[0].take(slice(0))._replace(data=padding)]
        shifts = np.cumsum([0, *(len(part.data) for part in parts)])
        shifted = (
            part._replace(begin=part.begin + shift)
            for part, shift in zip(parts, shifts)
        )
        return Suffixes(*map(np.concatenate, zip(*shifted)))


class WindowMatcher:
    """Extracts anchored suffixes and finds repeated windows of ``length`` bytes."""

    def __init__(self, length: int) -> None:
        if length < KEY_BYTES:
            raise ValueError(f"repeats must be at least {KEY_BYTES} bytes long")
        self.length = length
        # Suffix prefix length: long enough to make chance matches rare, short enough to leave
        # each window several candidate anchors.
        self.lead = KEY_BYTES * min(max(length // 32, 1), 4)

    def anchored(
        self, doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Suffixes]:
        """Yield the anchored suffixes of concatenated texts in batches of bounded size."""
        for base in range(0, len(data) - self.length + 1, _WINDOW_BATCH_SIZE):
            chunk = data[base : base + _WINDOW_BATCH_SIZE + self.length - 1]
            anchors, first, last = winnow(
                self._lead_hashes(chunk), self.length - self.lead + 1
            )
            text_indices = np.searchsorted(offsets, base + anchors, "right") - 1
            begin = np.maximum(first, offsets[text_indices] - base)
            size = (
                np.minimum(last + self.length, offsets[text_indices + 1] - base) - begin
            )
            start = base + begin - offsets[text_indices]
            suffixes = Suffixes(
                chunk,
                begin,
                size,
                anchors - begin,
                doc_ids[text_indices],
                start,
                0 * start,
            )
            yield suffixes.take(size >= self.length)

    def one_per_window(self, suffixes: Suffixes) -> Suffixes:
        """Expand the contexts to one suffix per window, as in a full suffix array."""
        rows, begin = expand_ranges(suffixes.begin, suffixes.size - self.length + 1)
        start = suffixes.start[rows] + begin - suffixes.begin[rows]
        size = np.full_like(begin, self.length)
        return suffixes.take(rows)._replace(
            begin=begin, size=size, anchor=0 * begin, start=start
        )

    def leads(self, suffixes: Suffixes) -> np.ndarray:
        """Return the first ``lead`` bytes of each suffix as fixed-width strings."""
        return (
            suffixes.bytes_from(suffixes.anchor, self.lead)
            .view(f"S{self.lead}")
            .ravel()
        )

    def repeats(self, suffixes: Suffixes) -> Spans:
        """Return the spans of all windows that have an earlier occurrence among ``suffixes``."""
        starts = suffixes.begin + suffixes.anchor
        order, lcp = ByteStrings(
            suffixes.data, starts, suffixes.size - suffixes.anchor
        ).sort()
        shares_prefix = (lcp >= self.lead) | (np.roll(lcp, -1) >= self.lead)
        candidates = suffixes.take(order[shares_prefix])
        starts = starts[order[shares_prefix]]
        lcp = lcp[shares_prefix]

        # Within each group sharing a prefix, also sort the reversed bytes preceding the anchors.
        left_contexts = ByteStrings(
            candidates.data[::-1], len(candidates.data) - starts, candidates.anchor
        )
        left_order, left_lcp = left_contexts.sort(np.cumsum(lcp < self.lead))
        position = candidates.start + candidates.anchor
        ranks = _dense_rank(candidates.doc, position)

        # Two windows that start `shift` bytes before their anchors are equal if and only if their
        # suffixes fall in the same longest common prefix (LCP) interval in both sort orders.
        max_shift = np.full(len(starts), -1)
        min_shift = np.full(len(starts), self.length)
        for shift in range(self.length - self.lead + 1):
            is_run_start = lcp < self.length - shift
            has_match = ~(is_run_start & np.roll(is_run_start, -1))[left_order]
            rows = left_order[has_match]
            group_ids = (
                np.cumsum(left_lcp < shift)[has_match] << 32
                | np.cumsum(is_run_start)[rows]
            )
            repeat_rows = rows[_find_later_occurrences(group_ids, ranks[rows])]
            max_shift[repeat_rows], min_shift[repeat_rows] = shift, np.minimum(
                min_shift[repeat_rows], shift
            )
        is_repeat = max_shift >= 0
        ends = position - min_shift + self.length
        return merge_spans(
            candidates.doc[is_repeat],
            (position - max_shift)[is_repeat],
            ends[is_repeat],
        )

    def _lead_hashes(self, data: np.ndarray) -> np.ndarray:
        keys = build_prefix_keys(data).astype(np.uint64)
        count = len(data) - self.lead + 1
        keys ^= keys >> np.uint64(32)
        hashes = np.ones(count, np.uint64)
        for offset in range(0, self.lead, KEY_BYTES):
            hashes += keys[offset : offset + count]
            hashes *= np.uint64(GOLDEN)
        return hashes


def deduplicate_contexts(suffixes: Suffixes) -> tuple[Suffixes, Spans]:
    """Return the first occurrence of each distinct context and the spans of the duplicates."""
    hashes = hash_ranges(suffixes.data, suffixes.begin, suffixes.begin + suffixes.size)
    ranks = _dense_rank(suffixes.doc, suffixes.start)
    order = np.lexsort((ranks, hashes))
    earliest = order[run_start_indices(hashes[order])]
    is_later = ranks[order] > ranks[earliest]
    rows = order[is_later]
    earliest = earliest[is_later]
    contexts = ByteStrings(suffixes.data, suffixes.begin, suffixes.size)
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[rows] = contexts.common_prefix(rows, earliest) == suffixes.size[rows]
    duplicates = suffixes.take(is_duplicate)
    spans = merge_spans(
        duplicates.doc, duplicates.start, duplicates.start + duplicates.size
    )
    return suffixes.take(~is_duplicate), spans


def _dense_rank(doc_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    order = np.lexsort((positions, doc_ids))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(run_start_mask(doc_ids[order], positions[order]))
    return ranks


def _find_later_occurrences(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    order = np.argsort(group_ids, kind="stable")
    is_group_start = run_start_mask(group_ids[order])
    min_ranks = np.minimum.reduceat(ranks[order], np.flatnonzero(is_group_start))
    return order[ranks[order] > min_ranks[np.cumsum(is_group_start) - 1]]
