"""Word shingle sets for documents, and a sketch of shingle frequencies across a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footwatch.llm.arrays import (
    expand_ranges,
    hash_ranges,
    run_start_indices,
    run_start_mask,
)
from footwatch.llm.batches import (
    Batches,
    map_batches,
    map_groups,
    build_record_batch,
    chunk_text_batches,
)
from footwatch.llm.tokens import split_words

SKETCH_BITS = 20

_STRIPES, _SALTS = 256, 32
_SHORTNESS_BITS = 5
_WORDS_AT_ONCE = 1 << 18
_SKETCH_STRIPE_SCHEMA = pa.schema(
    [("stripe", pa.int64()), ("salt", pa.int64()), ("counts", pa.binary())]
)


class ShingleSets:
    """The distinct shingles of each text in a batch, stored as sorted 64-bit fingerprints.

    A shingle is ``width`` consecutive words, with ASCII letters lowercased. A text with fewer words
    has a single shingle containing all of them, and a text without words has none. The high bits of
    a fingerprint are larger for shorter shingles, so long shingles, which are rarer, sort first.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = split_words(texts, lower_ascii=True)
        shingle_counts = np.maximum(
            words.counts - width + 1, np.minimum(words.counts, 1)
        )
        doc_indices, shingle_starts = expand_ranges(words.bounds[:-1], shingle_counts)
        shingle_ends = shingle_starts + np.minimum(words.counts, width)[doc_indices]

        cum_lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        max_rank = (1 << _SHORTNESS_BITS) - 1
        length_rank = max_rank - np.minimum(
            (cum_lengths[shingle_ends] - cum_lengths[shingle_starts]) * 3 // width,
            max_rank,
        )
        hashes = hash_ranges(words.hashes, shingle_starts, shingle_ends) >> np.uint64(
            _SHORTNESS_BITS
        )
        hashes |= length_rank.astype(np.uint64) << np.uint64(64 - _SHORTNESS_BITS)

        doc_ends = np.cumsum(shingle_counts).tolist()
        for start, end in zip([0, *doc_ends], doc_ends):
            hashes[start:end].sort()
        is_first = run_start_mask(doc_indices, hashes)
        self.hashes = hashes[is_first]
        self.owners = doc_indices[is_first]
        self.bounds = np.searchsorted(self.owners, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.bounds)

    def cells(self, num_buckets: int) -> np.ndarray:
        """Return each shingle's hash bucket. ``num_buckets`` must be a power of two."""
        return self.hashes.view(np.int64) & (num_buckets - 1)


class ShingleBitsets:
    """Shingle sets encoded as bitsets for vectorized pairwise intersection.

    ``group_ids`` gives the group of each set. A bitset has one bit per shingle that occurs more
    than once in its group, so bitsets stay small however many near-duplicates the group contains.
    """

    def __init__(self, shingle_sets: ShingleSets, group_ids: np.ndarray) -> None:
        order = np.lexsort((shingle_sets.hashes, group_ids[shingle_sets.owners]))
        doc_indices = shingle_sets.owners[order]
        is_run_start = run_start_mask(
            group_ids[doc_indices], shingle_sets.hashes[order]
        )
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        doc_indices = doc_indices[is_shared]
        is_run_start = is_run_start[is_shared]
        shingle_ids = np.cumsum(is_run_start)
        word_index, bit_index = np.divmod(
            shingle_ids - shingle_ids[run_start_indices(group_ids[doc_indices])], 64
        )

        bits_per_group = np.bincount(
            group_ids[doc_indices[is_run_start]], minlength=group_ids.max() + 1
        )
        self._widths = bits_per_group[group_ids] // 64 + 1
        self._starts = np.cumsum(self._widths) - self._widths
        self._words = np.zeros(self._widths.sum(), np.uint64)
        np.add.at(
            self._words,
            self._starts[doc_indices] + word_index,
            np.uint64(1) << bit_index.astype(np.uint64),
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's intersection size. Both sets of a pair must be in the same group."""
        intersection_sizes = np.empty(len(left), np.int64)
        batch_size = max(_WORDS_AT_ONCE // self._widths[left].max(initial=1), 1)
        for start in range(0, len(left), batch_size):
            left_batch = left[start : start + batch_size]
            right_batch = right[start : start + batch_size]
            pair_indices, left_offsets = expand_ranges(
                self._starts[left_batch], self._widths[left_batch]
            )
            right_offsets = (
                left_offsets
                + (self._starts[right_batch] - self._starts[left_batch])[pair_indices]
            )
            popcounts = np.bitwise_count(
                self._words[left_offsets] & self._words[right_offsets]
            )
            intersection_sizes[start : start + batch_size] = np.bincount(
                pair_indices, popcounts
            )
        return intersection_sizes


def build_frequency_sketch(docs: DataFrame, width: int) -> np.ndarray:
    """Return the log2-scaled shingle frequency of each of the 2**SKETCH_BITS hash buckets.

    All documents are counted. Buckets whose count does not exceed the noise floor are set to 0.
    """
    num_buckets = 1 << SKETCH_BITS

    def count_shingles(batches: Batches) -> Batches:
        counts = np.zeros(num_buckets, np.int64)
        for chunk in chunk_text_batches(batches):
            np.add.at(counts, ShingleSets(chunk["text"], width).cells(num_buckets), 1)
        if total := counts.sum():
            stripes = [
                _compress_counts(stripe) for stripe in np.split(counts, _STRIPES)
            ]
            yield build_record_batch(
                _SKETCH_STRIPE_SCHEMA,
                range(_STRIPES),
                [total % _SALTS] * _STRIPES,
                stripes,
            )

    def merge_counts(
        batch: pa.RecordBatch, group_starts: np.ndarray
    ) -> Iterator[tuple]:
        packed = batch["counts"].to_pylist()
        group_bounds = zip(group_starts, [*group_starts[1:], len(batch)])
        sums = [
            _compress_counts(sum(map(_decompress_counts, packed[start:end])))
            for start, end in group_bounds
        ]
        yield batch["stripe"].take(group_starts), batch["salt"].take(group_starts), sums

    stripes = map_batches(docs.select("text"), count_shingles, _SKETCH_STRIPE_SCHEMA)
    for group_keys in (["stripe", "salt"], ["stripe"]):
        stripes = map_groups(stripes, group_keys, merge_counts, _SKETCH_STRIPE_SCHEMA)
    counts = np.zeros((_STRIPES, num_buckets // _STRIPES))
    for row in stripes.collect():
        counts[row.stripe] = _decompress_counts(row.counts)
    median_count = np.median(counts)
    excess = np.maximum(counts.ravel() - median_count - 4 * np.sqrt(median_count), 0)
    return np.ceil(np.log2(1 + excess)).astype(np.uint8)


def _compress_counts(counts: np.ndarray) -> bytes:
    return pa.compress(counts.tobytes(), "zstd", asbytes=True)


def _decompress_counts(packed: bytes) -> np.ndarray:
    decompressed_size = 8 * (1 << SKETCH_BITS) // _STRIPES
    return np.frombuffer(
        pa.decompress(packed, decompressed_size, "zstd", asbytes=True), np.int64
    )
