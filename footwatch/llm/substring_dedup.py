"""Cross-document passage deduplication using seed-and-extend matching.

A *window* is a word sequence of the minimum duplicate length. Winnowing selects a short *anchor*
n-gram in every window based only on its content, so equal windows have equal anchors. A *seed* is
one occurrence of an anchor, and its *context* (the ``reach`` column) spans all the windows that
selected it.

1. Join documents on their anchors and drop seeds whose anchor occurs in no other document.
2. Mark a seed's entire context as a duplicate if it also occurs in an earlier document. This only
   needs fingerprints, so the words of heavily duplicated passages are not fetched again.
3. Fetch the context words of the remaining seeds and extend their matches word by word.
4. Merge matches of at least one window into maximal spans and remove them.

Words and contexts are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, posexplode, struct

from footwatch.llm.arrays import (
    expand_ranges,
    hash_ranges,
    merge_spans,
    run_start_indices,
    run_start_mask,
    mix_hash64,
    winnow,
)
from footwatch.llm.batches import (
    select_id_and_text,
    map_groups,
    map_texts,
    build_list_array,
    columns_to_numpy,
    checkpoint_and_cleanup,
    flatten_list_array,
)
from footwatch.llm.spans import SPANS_SCHEMA, remove_spans
from footwatch.llm.tokens import split_words
from footwatch.operators.joins import join_lookup

_LOCATION_COLUMNS = ("doc_id", "start", "end", "at")
_SEED_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("anchor", "reach", *_LOCATION_COLUMNS)]
)
_SEED_CONTEXT_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("anchor", *_LOCATION_COLUMNS)),
        ("crowded", pa.bool_()),
        ("hashes", pa.list_(pa.int64())),
    ]
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, max_variants: int = 256
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, and repeats within a single document are kept. An anchor with more than
    ``max_variants`` seeds to extend is a hot key (``crowded``): to avoid skew, its seeds are
    expanded into full windows and joined rather than sent to one task. The result is the same.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the merged removed
    ``spans`` as word offsets, and the remaining words as ``text``, joined by single spaces. Other
    columns are ignored. Null text has no words. Rows with a null id have nothing removed and are
    never matched against. Rows that share an id are treated as one document and have the same spans
    removed. Texts are never truncated, and empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    matcher = _PassageMatcher(window=min_words, anchor=max(min_words // 4, 1))
    docs = select_id_and_text(docs)
    corpus = docs.dropna()

    seeds = checkpoint_and_cleanup(map_texts(corpus, matcher.seeds, _SEED_SCHEMA))
    seeds = checkpoint_and_cleanup(
        join_lookup(seeds, _find_shared_anchors(seeds), "anchor", "left_semi")
    )

    first_docs = seeds.groupBy("reach").agg(F.min("doc_id").alias("first_doc"))
    seeds_with_first_doc = checkpoint_and_cleanup(
        join_lookup(seeds, first_docs, "reach")
    )
    full_matches = seeds_with_first_doc.filter(col("doc_id") > col("first_doc"))

    requests = _build_extension_requests(
        seeds_with_first_doc.filter(col("doc_id") == col("first_doc")), max_variants
    )
    contexts = checkpoint_and_cleanup(
        map_texts(corpus.join(requests, "doc_id"), matcher.flanks, _SEED_CONTEXT_SCHEMA)
    )
    extended_matches = map_groups(
        contexts.filter(~col("crowded")), ["anchor"], matcher.extend, SPANS_SCHEMA
    )
    window_matches = _find_repeated_windows(contexts.filter("crowded"), min_words)

    spans = (
        full_matches.select(SPANS_SCHEMA.names)
        .union(extended_matches)
        .union(window_matches)
    )
    return remove_spans(docs, spans, bytes.split, _join_words).select(
        "doc_id",
        col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        col("kept").cast("string").alias("text"),
    )


def _join_words(slices: list[Sequence[bytes]]) -> bytes:
    return b" ".join(chain.from_iterable(slices))


def _find_shared_anchors(seeds: DataFrame) -> DataFrame:
    """Return the anchors that occur in more than one document, with their seed counts."""
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("shared")
    return (
        seeds.groupBy("anchor")
        .agg(is_shared, count("*").alias("n_seeds"))
        .filter("shared")
    )


def _build_extension_requests(variants: DataFrame, max_variants: int) -> DataFrame:
    """Collect, for each document, the seeds that must be extended word by word."""
    seeds = join_lookup(variants, _find_shared_anchors(variants), "anchor")
    is_hot = (col("n_seeds") > max_variants).alias("crowded")
    request = struct("anchor", "start", "end", "at", is_hot)
    return seeds.groupBy("doc_id").agg(collect_list(request).alias("seeds"))


def _find_repeated_windows(hot_seeds: DataFrame, min_words: int) -> DataFrame:
    windows = hot_seeds.select(
        "doc_id", "start", posexplode("hashes").alias("offset", "window")
    )
    first_docs = windows.groupBy("window").agg(F.min("doc_id").alias("first_doc"))
    start = col("start") + col("offset")
    return (
        join_lookup(windows, first_docs, "window")
        .filter(col("doc_id") > col("first_doc"))
        .select("doc_id", start.alias("start"), (start + min_words).alias("end"))
    )


@dataclass(frozen=True)
class _PassageMatcher:
    """Executor-side matching steps. ``window`` and ``anchor`` are lengths in words."""

    window: int
    anchor: int

    def seeds(self, batch: pa.RecordBatch) -> tuple:
        """Return each seed's fingerprints, context ``start:end`` and anchor position ``at``."""
        words = split_words(batch["text"])
        ngram_starts = np.arange(max(len(words.hashes) - self.anchor + 1, 0))
        ngram_hashes = hash_ranges(
            words.hashes, ngram_starts, ngram_starts + self.anchor
        )
        anchor_pos, first_window, last_window = winnow(
            ngram_hashes, self.window - self.anchor + 1
        )

        doc_indices = np.searchsorted(words.bounds, anchor_pos, "right") - 1
        start = np.maximum(first_window, words.bounds[doc_indices])
        end = np.minimum(last_window + self.window, words.bounds[doc_indices + 1])
        doc_indices, start, end, anchor_pos = (
            v[end - start >= self.window] for v in (doc_indices, start, end, anchor_pos)
        )
        context_hashes = hash_ranges(words.hashes, start, end)
        relative_positions = (
            position - words.bounds[doc_indices]
            for position in (start, end, anchor_pos)
        )
        return (
            ngram_hashes[anchor_pos].view(np.int64),
            context_hashes.view(np.int64),
            batch["doc_id"].take(doc_indices),
            *relative_positions,
        )

    def flanks(self, batch: pa.RecordBatch) -> tuple:
        """Return the requested seeds with their word hashes, or window hashes for hot anchors."""
        words = split_words(batch["text"])
        doc_indices, seeds = flatten_list_array(batch["seeds"])
        in_bounds = columns_to_numpy(seeds, "end")[0] <= words.counts[doc_indices]
        doc_indices = doc_indices[in_bounds]
        seeds = seeds.filter(in_bounds)
        anchor, start, end, anchor_pos, is_hot = columns_to_numpy(
            seeds, "anchor", "start", "end", "at", "crowded"
        )

        widths = np.where(is_hot, self.window, 1)
        seed_indices, positions = expand_ranges(
            words.bounds[doc_indices] + start, end - start - widths + 1
        )
        hashes = words.hashes[positions]
        is_window = is_hot[seed_indices]
        hashes[is_window] = hash_ranges(
            words.hashes, positions[is_window], positions[is_window] + self.window
        )
        hash_lists = build_list_array(
            hashes.view(np.int64), seed_indices, len(doc_indices)
        )
        return (
            anchor,
            batch["doc_id"].take(doc_indices),
            start,
            end,
            anchor_pos,
            is_hot,
            hash_lists,
        )

    def extend(self, seeds: pa.RecordBatch, _: np.ndarray) -> Iterator[tuple]:
        """Yield duplicate spans among seeds that share an anchor, without comparing all pairs.

        Each seed is extended in both directions against the earliest seed in its group. Any window
        not covered by that match contains the mismatching word, so it can only equal a window of a
        seed that mismatched at the same word. Those seeds form the next iteration's groups. Each
        seed tracks its unresolved windows as the range ``min_before:max_before`` of the number of
        words they have before the anchor.
        """
        group_keys, doc_ids, start, end, anchor_pos = columns_to_numpy(
            seeds, "anchor", *_LOCATION_COLUMNS
        )
        word_hashes = seeds["hashes"].flatten().to_numpy()
        anchor_offsets = np.cumsum(end - start) - (end - anchor_pos)
        n_before = anchor_pos - start
        n_after = end - anchor_pos - self.anchor
        min_extension = self.window - self.anchor

        rows, min_before, max_before = (
            np.arange(len(doc_ids)),
            min_extension - n_after,
            n_before,
        )
        while len(rows):
            order = np.lexsort((doc_ids[rows], group_keys))
            is_group_start = run_start_mask(group_keys[order])
            order = order[~(is_group_start & np.roll(is_group_start, -1))]
            rows, group_keys, min_before, max_before = (
                rows[order],
                group_keys[order],
                min_before[order],
                max_before[order],
            )
            group_starts = run_start_indices(group_keys)
            left_len = _match_lengths(
                word_hashes, anchor_offsets - 1, n_before, rows, rows[group_starts], -1
            )
            right_len = _match_lengths(
                word_hashes,
                anchor_offsets + self.anchor,
                n_after,
                rows,
                rows[group_starts],
                1,
            )

            is_duplicate = (left_len + right_len >= min_extension) & (
                doc_ids[rows] > doc_ids[rows[group_starts]]
            )
            match_starts = anchor_pos[rows] - left_len
            match_ends = anchor_pos[rows] + self.anchor + right_len
            yield merge_spans(
                doc_ids[rows[is_duplicate]],
                match_starts[is_duplicate],
                match_ends[is_duplicate],
            )

            rows, group_starts = np.tile(rows, 2), np.tile(group_starts, 2)
            mismatch_offsets = np.concatenate([-1 - left_len, self.anchor + right_len])
            min_before = np.concatenate(
                [np.maximum(min_before, left_len + 1), min_before]
            )
            max_before = np.concatenate(
                [
                    max_before,
                    np.minimum(
                        max_before, np.minimum(left_len, min_extension - right_len - 1)
                    ),
                ]
            )
            rows, group_starts, mismatch_offsets, min_before, max_before = (
                v[min_before <= max_before]
                for v in (rows, group_starts, mismatch_offsets, min_before, max_before)
            )
            mismatch_hashes = word_hashes[anchor_offsets[rows] + mismatch_offsets].view(
                np.uint64
            )
            group_keys = (
                mix_hash64((group_starts << 32) + mismatch_offsets) ^ mismatch_hashes
            )


def _match_lengths(
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    max_lengths: np.ndarray,
    rows: np.ndarray,
    ref_rows: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive matching words for each seed pair, from ``offsets`` in one direction."""
    limits = np.minimum(max_lengths[rows], max_lengths[ref_rows])
    lengths = np.where(rows == ref_rows, limits, 0)
    active = np.flatnonzero(lengths < limits)
    while len(active):
        step = direction * lengths[active]
        active = active[
            word_hashes[offsets[rows[active]] + step]
            == word_hashes[offsets[ref_rows[active]] + step]
        ]
        lengths[active] += 1
        active = active[lengths[active] < limits[active]]
    return lengths
