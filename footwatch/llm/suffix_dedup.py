"""Exact byte-level substring deduplication using a distributed, sparse suffix array.

1. Sample the suffixes to choose splitters that range-partition them into similarly sized buckets.
2. Shuffle each suffix to the bucket for its prefix, in compressed blocks. To keep blocks large,
   each task has a limited fan-out, so very large bucket counts need several shuffle stages.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes to find duplicates.

A prefix frequent enough to skew a bucket is a *hot prefix* (``crowded``). Its suffixes are replaced
by one suffix per window, keyed by the full window and then its position, so that they spread over
as many buckets as needed. A run of equal windows can then cross a bucket boundary. Each splitter is
itself the last suffix of its bucket, so the next bucket handles this by comparing against it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, octet_length

from footwatch.llm.arrays import hash_ranges, run_start_mask, mix_hash64
from footwatch.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    map_groups,
    columns_to_numpy,
    build_record_batch,
    checkpoint_and_cleanup,
    chunk_text_batches,
)
from footwatch.llm.spans import SPANS_SCHEMA, remove_spans
from footwatch.llm.suffixes import Spans, Suffixes, WindowMatcher, deduplicate_contexts
from footwatch.llm.tokens import to_byte_buffer

# Limits on the data collected and sent to every task. They affect load balance, never the result.
MAX_SPLITTERS = 1 << 13
MAX_HOT_PREFIXES = 1 << 18
SAMPLES_PER_BUCKET = 48
# Maximum number of shuffle destinations per task, and maximum number of sort tasks.
FANOUT = 1 << 12
MAX_SORTING_TASKS = 1 << 17

_SHUFFLE_BATCH_BYTES = 1 << 23
_HOT_PREFIX_BATCH_SIZE = 1 << 12
_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "suffixes": pa.binary(), "spans": pa.binary()}
)
_SAMPLE_SCHEMA = pa.schema(
    [("suffixes", pa.binary()), ("leads", pa.list_(pa.binary()))]
)
_KEY_SCHEMA = pa.schema([("key", pa.binary())])


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, bucket_bytes: int = 1 << 22
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` UTF-8 bytes that also occur earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one.
    Substrings may overlap their earlier occurrence, never cross documents, and are detected on the
    original input. The result is exact. Each task sorts the suffixes of about ``bucket_bytes`` of
    text at a time.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the merged removed
    ``spans`` and the ``kept`` bytes, which may end mid-character. Other columns are ignored. Null
    text is treated as empty. Rows with a null id have nothing removed and are never matched
    against. Rows that share an id are treated as one document and have the same spans removed.
    """
    matcher = WindowMatcher(min_bytes)
    docs = select_id_and_text(docs)
    corpus = docs.dropna()
    total = corpus.agg(F.sum(octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(math.ceil(total / bucket_bytes), shuffle_partitions)
    partitioner = _build_range_partitioner(corpus, matcher, total, n_buckets)

    # Tasks deduplicate within each shuffle batch, so a retry must produce the same batches.
    strides = partitioner.strides()
    sorted_corpus = corpus.sortWithinPartitions("doc_id")
    blocks = map_batches(
        sorted_corpus, partial(partitioner.ship, strides.pop()), _BLOCK_SCHEMA
    )
    while strides:
        rebalanced = blocks.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        blocks = map_batches(
            rebalanced, partial(_repack_blocks, strides.pop()), _BLOCK_SCHEMA
        )
    n_sort_tasks = min(partitioner.n_buckets, MAX_SORTING_TASKS)
    spans = map_groups(
        blocks, ["bucket"], partitioner.compare, SPANS_SCHEMA, tasks=n_sort_tasks
    )
    return remove_spans(docs, spans, bytes, b"".join).withColumnRenamed(
        "n_units", "n_bytes"
    )


def _build_range_partitioner(
    corpus: DataFrame, matcher: WindowMatcher, total: int, n_buckets: int
) -> _RangePartitioner:
    """Build a partitioner from the hot prefixes and splitters found in a sample of all suffixes."""
    expected_suffixes = 2 * total / (matcher.length - matcher.lead + 2)
    sample_interval = max(int(expected_suffixes / (n_buckets * SAMPLES_PER_BUCKET)), 1)

    def sample_suffixes(batches: Batches) -> Batches:
        for suffixes, _ in _iter_shuffle_batches(batches, matcher):
            hashes = mix_hash64(
                mix_hash64(suffixes.doc) + suffixes.start.astype(np.uint64)
            )
            sampled = suffixes.take(hashes % np.uint64(sample_interval) == 0)
            yield build_record_batch(
                _SAMPLE_SCHEMA, [sampled.pack()], [matcher.leads(sampled).tolist()]
            )

    sample = checkpoint_and_cleanup(
        map_batches(corpus, sample_suffixes, _SAMPLE_SCHEMA)
    )
    prefix_counts = (
        sample.select(explode("leads").alias("lead")).groupBy("lead").count()
    )
    frequent_prefixes = prefix_counts.filter(col("count") > SAMPLES_PER_BUCKET // 2)
    hot_prefixes = (
        frequent_prefixes.orderBy(desc("count"), "lead")
        .limit(MAX_HOT_PREFIXES)
        .collect()
    )
    base_partitioner = _RangePartitioner(
        matcher,
        np.sort(np.array([row.lead for row in hot_prefixes], f"S{matcher.lead}")),
    )

    def extract_sort_keys(batches: Batches) -> Batches:
        for block in (
            block for batch in batches for block in batch["suffixes"].to_pylist()
        ):
            for _, keys, _ in base_partitioner.keyed(Suffixes.unpack(block)):
                yield build_record_batch(_KEY_SCHEMA, keys.tolist())

    buckets_per_range = math.ceil(n_buckets / MAX_SPLITTERS)
    n_ranges = math.ceil(n_buckets / buckets_per_range)
    keys = map_batches(sample.select("suffixes"), extract_sort_keys, _KEY_SCHEMA)
    target_size = MAX_SPLITTERS * SAMPLES_PER_BUCKET
    sampled_keys = (
        keys.sample(target_size / max(keys.count(), target_size), seed=0)
        .limit(2 * target_size)
        .toArrow()
    )
    sorted_keys = np.sort(
        np.array(sampled_keys["key"].to_pylist(), base_partitioner.key_type)
    )
    # Expanding hot prefixes adds suffixes, which increases the number of buckets needed.
    step = min(max(len(sorted_keys) // n_ranges, 1), SAMPLES_PER_BUCKET)
    return _RangePartitioner(
        matcher,
        base_partitioner.crowded,
        np.unique(sorted_keys[step::step]),
        buckets_per_range,
    )


@dataclass(frozen=True)
class _RangePartitioner:
    """Range-partitions suffixes into buckets by sort key.

    If there are too many buckets, each range is hash-partitioned into ``lanes`` buckets.
    """

    windows: WindowMatcher
    crowded: np.ndarray
    splitters: np.ndarray | None = None
    lanes: int = 1

    @property
    def n_buckets(self) -> int:
        return (len(self.splitters) + 1) * self.lanes

    def strides(self) -> list[int]:
        """Return how many adjacent buckets share a destination per shuffle stage, last first."""
        strides = [1]
        while strides[-1] * FANOUT < self.n_buckets:
            strides.append(strides[-1] * FANOUT)
        return strides

    def ship(self, stride: int, batches: Batches) -> Batches:
        """Yield suffix blocks for the first shuffle, plus any duplicate spans already found."""
        for shuffle_batch, spans in _iter_shuffle_batches(batches, self.windows):
            if len(spans[0]):
                arbitrary_bucket = int(spans[0][0]) % self.n_buckets
                yield build_record_batch(
                    _BLOCK_SCHEMA,
                    [arbitrary_bucket],
                    [None],
                    [np.stack(spans).tobytes()],
                )
            for suffixes, keys, prefix_length in self.keyed(shuffle_batch):
                buckets = np.searchsorted(self.splitters, keys) * self.lanes
                if self.lanes > 1:
                    anchor_offsets = suffixes.begin + suffixes.anchor
                    hashes = hash_ranges(
                        suffixes.data, anchor_offsets, anchor_offsets + prefix_length
                    )
                    buckets += hashes.view(np.int64) % self.lanes
                yield _pack_blocks(suffixes._replace(bucket=buckets), stride)

    def compare(self, blocks: pa.RecordBatch, starts: np.ndarray) -> Iterator[Spans]:
        """Yield the duplicate spans within each bucket and across its lower boundary."""
        for spans in blocks["spans"].drop_null().to_pylist():
            yield tuple(np.frombuffer(spans, np.int64).reshape(3, -1))
        for start, end in zip(starts, [*starts[1:], len(blocks)]):
            packed = blocks["suffixes"][start:end].drop_null().to_pylist()
            boundary = self._boundary(blocks["bucket"][start].as_py() // self.lanes)
            if packed:
                suffixes = Suffixes.concatenate(
                    [*boundary, *map(Suffixes.unpack, packed)]
                )
                yield self.windows.repeats(suffixes)

    @property
    def key_type(self) -> str:
        """The sort key dtype: window bytes, a hot-prefix flag byte, document id and position."""
        return f"S{self.windows.length + 17}"

    def keyed(self, suffixes: Suffixes) -> Iterator[tuple[Suffixes, np.ndarray, int]]:
        """Yield the suffixes to sort, their sort keys and the number of text bytes per key."""
        prefixes = self.windows.leads(suffixes)
        is_hot = np.searchsorted(self.crowded, prefixes, "right") > np.searchsorted(
            self.crowded, prefixes
        )
        yield suffixes.take(~is_hot), prefixes[~is_hot].astype(
            self.key_type
        ), self.windows.lead

        hot_rows = np.flatnonzero(is_hot)
        window_length = self.windows.length
        for batch_start in range(0, len(hot_rows), _HOT_PREFIX_BATCH_SIZE):
            expanded = self.windows.one_per_window(
                suffixes.take(hot_rows[batch_start:][:_HOT_PREFIX_BATCH_SIZE])
            )
            locations = np.column_stack(
                [expanded.doc ^ np.int64(-(1 << 63)), expanded.start]
            ).astype(">i8")
            hot_flags = np.ones((len(locations), 1), np.uint8)
            keys = np.hstack(
                [
                    expanded.bytes_from(0, window_length),
                    hot_flags,
                    locations.view(np.uint8),
                ]
            )
            yield expanded, keys.view(self.key_type).ravel(), window_length

    def _boundary(self, number: int) -> list[Suffixes]:
        """Return the previous range's last suffix if its run of equal windows may continue here."""
        key = self.splitters[:number][-1:].view(np.uint8)
        window_length = self.windows.length
        if number == 0 or not key[window_length]:
            return []
        encoded_doc_id, start = key[window_length + 1 :].view(">i8").astype(np.int64)
        columns = np.array(
            [
                [0],
                [window_length],
                [0],
                [encoded_doc_id ^ np.int64(-(1 << 63))],
                [start],
                [0],
            ]
        )
        return [Suffixes(key[:window_length], *columns)]


def _pack_blocks(suffixes: Suffixes, stride: int) -> pa.RecordBatch:
    """Pack suffixes into one block per non-empty group of ``stride`` consecutive buckets."""
    destinations = suffixes.bucket // stride
    order = np.argsort(destinations, kind="stable")
    block_starts = np.flatnonzero(run_start_mask(destinations[order]))
    blocks = [suffixes.take(rows).pack() for rows in np.split(order, block_starts)[1:]]
    return build_record_batch(
        _BLOCK_SCHEMA, destinations[order[block_starts]], blocks, [None] * len(blocks)
    )


def _repack_blocks(stride: int, batches: Batches) -> Batches:
    """Repack blocks for the next shuffle stage."""
    for batch in batches:
        yield batch.filter(batch["spans"].is_valid())
        if packed := batch["suffixes"].drop_null().to_pylist():
            suffixes = Suffixes.concatenate(
                [Suffixes.unpack(block) for block in packed]
            )
            yield _pack_blocks(suffixes, stride)


def _iter_shuffle_batches(
    batches: Batches, matcher: WindowMatcher
) -> Iterator[tuple[Suffixes, Spans]]:
    """Yield a task's suffixes in deduplicated multi-megabyte batches, with the duplicate spans."""
    buffer: list[tuple[Suffixes, Spans]] = []

    def flush() -> tuple[Suffixes, Spans]:
        parts, spans = zip(*buffer)
        buffer.clear()
        suffixes, new_spans = deduplicate_contexts(Suffixes.concatenate(parts))
        return suffixes, tuple(map(np.concatenate, zip(new_spans, *spans)))

    for chunk in chunk_text_batches(batches):
        for suffixes in matcher.anchored(
            *columns_to_numpy(chunk, "doc_id"), *to_byte_buffer(chunk["text"])
        ):
            # Periodic text has an anchor at every period, so deduplicate early to limit memory use.
            is_dense = suffixes.size.sum() > 8 * len(suffixes.data)
            empty_spans = (np.zeros(0, np.int64),) * 3
            buffer.append(
                deduplicate_contexts(suffixes) if is_dense else (suffixes, empty_spans)
            )
            if sum(len(part.data) for part, _ in buffer) >= _SHUFFLE_BATCH_BYTES:
                yield flush()
    if buffer:
        yield flush()
