"""Exact near-duplicate clustering by Jaccard similarity, using an R-tree over count vectors.

Shingles are hashed into buckets, and a document's per-bucket counts form a point. The overlap of
two documents is at most the sum of their element-wise minima. The same bound holds for the corners
of two bounding boxes, so an R-tree self-join prunes most pairs without comparing them. The
remaining candidate pairs are verified against their shingle sets.

A whole corpus does not fit in one tree, so documents are first assigned to *blocks* such that any
two similar documents share a block. Blocking uses prefix filtering: with all sets ordered from rare
to common, similar sets share a shingle in their prefixes. The documents with such a shingle form a
block, keyed by the smallest id, which merges the many blocks that the same duplicates would
otherwise produce. Large blocks are split into tiles. A task links each document only to the
smallest id in its local component, so it emits fewer edges than it has documents, regardless of
the number of similar pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from footwatch.llm.arrays import expand_ranges, mix_hash64, union_components
from footwatch.llm.batches import (
    select_id_and_text,
    map_groups,
    map_texts,
    build_list_array,
    columns_to_numpy,
    checkpoint_and_cleanup,
)
from footwatch.llm.rtree import BoundingBoxes, RTree
from footwatch.llm.shingles import ShingleBitsets, ShingleSets, build_frequency_sketch
from footwatch.llm.tiles import (
    TILE_KEY_COLUMNS,
    build_covering_tiles,
    pair_slices,
    slice_blocks,
)
from footwatch.operators.fraud.components import connected_components
from footwatch.operators.joins import broadcast_if_small, join_lookup

COUNT_VECTOR_SIZE = 64
# Fixed cost per document, added to its shingle count. This bounds the number of pairs in a tile.
DOCUMENT_OVERHEAD = 2_000

_PROFILE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("set_sum", pa.int64()),
        ("set_check", pa.int64()),
        ("counts", pa.list_(pa.int32())),
        ("rarest", pa.list_(pa.int64())),
    ]
)
_SET_KEY_COLUMNS = ["set_sum", "set_check"]
_CANDIDATE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*TILE_KEY_COLUMNS, "doc_id", "node", "rest")]
)
_EDGE_SCHEMA = pa.schema([("node", pa.int64()), ("other", pa.int64())])
_DEGREE_SCHEMA = pa.schema([("node", pa.int64()), ("neighbours", pa.int64())])
# Coordinates of an R-tree point: tile index, set size, positional overlap bound, count vector.
_TILE = 0
_SIZE = 1
_REST = 2
_COUNTS = slice(3, None)

Pairs = tuple[np.ndarray, np.ndarray]
MaterializeFn = Callable[[DataFrame], DataFrame]


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, slice_load: int = 600_000
) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity >= ``threshold``.

    Each document is represented by its distinct shingles of ``width`` words (see
    :class:`ShingleSets`). The threshold is inclusive and compared exactly. Texts are never
    truncated. A task holds about ``2 * slice_load`` shingles at a time; this setting does not
    affect the result.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id
    in the component). Other columns are ignored. A text that is null or has no words has an empty
    set and no links. A row with a null id has no links and a null component. Duplicate rows are
    preserved, but an id must not map to two different texts. Empty input gives empty output.
    """
    return _assign_groups(
        _SimilarityJoin.of(width, threshold), select_id_and_text(docs), slice_load
    ).drop("node")


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, slice_load: int = 600_000
) -> DataFrame:
    """Return :func:`jaccard_components` plus ``n_links``, the number of other rows linked directly.

    Rows with identical sets, including duplicate rows, count as links of each other without being
    compared. Distinct sets within a component are compared in tiles. No pairs are emitted, but the
    cost is quadratic in the number of such sets, so prefer :func:`jaccard_components` unless link
    counts are needed.
    """
    sim_join = _SimilarityJoin.of(width, threshold)
    docs = select_id_and_text(docs)
    members = checkpoint_and_cleanup(_assign_groups(sim_join, docs, slice_load))
    nodes = members.dropna().groupBy(
        "node", "n_shingles", col("component_id").alias("block")
    )
    nodes = checkpoint_and_cleanup(nodes.agg(count("*").alias("weight")))

    multi_node_blocks = (
        nodes.filter(col("node") != col("block")).select("block").distinct()
    )
    candidates = join_lookup(nodes, multi_node_blocks, "block", "left_semi")
    candidates = candidates.withColumns({"host": lit(True), "rest": col("n_shingles")})
    texts = (
        docs.dropna()
        .toDF("node", "text")
        .join(candidates, "node", "left_semi")
        .distinct()
    )
    sliced = slice_blocks(candidates, "node", _document_cost(), slice_load).join(
        checkpoint_and_cleanup(texts), "node"
    )
    tile_degrees = map_groups(
        build_covering_tiles(sliced),
        TILE_KEY_COLUMNS,
        sim_join.neighbours,
        _DEGREE_SCHEMA,
    )

    partial_degrees = tile_degrees.union(nodes.select("node", col("weight") - 1))
    degrees = partial_degrees.groupBy("node").agg(F.sum("neighbours").alias("n_links"))
    return join_lookup(members, degrees, "node", "left").select(
        "doc_id", "n_shingles", "component_id", zeroifnull("n_links").alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each component, preserving all columns."""
    components = jaccard_components(docs, width, threshold)
    duplicate_ids = checkpoint_and_cleanup(
        components.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").select(
        docs["*"]
    )


def _assign_groups(
    sim_join: _SimilarityJoin, docs: DataFrame, slice_load: int
) -> DataFrame:
    """Return each row's set size, component and, if linkable, the ``node`` representing its set."""
    frequency_ranks = build_frequency_sketch(docs, sim_join.width)
    profiles = checkpoint_and_cleanup(
        map_texts(
            docs,
            lambda batch: sim_join.profile(batch, frequency_ranks),
            _PROFILE_SCHEMA,
        )
    )
    num_partitions = max(
        profiles.rdd.getNumPartitions(),
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    def materialize(df: DataFrame) -> DataFrame:
        """Checkpoint and coalesce. Derived data is smaller than the texts and needs no more tasks."""
        return checkpoint_and_cleanup(df).coalesce(num_partitions)

    # Deduplicate identical sets so that only the smallest doc_id of each enters the join.
    is_linkable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    representatives = materialize(
        profiles.filter(is_linkable)
        .groupBy(_SET_KEY_COLUMNS)
        .agg(F.min("doc_id").alias("node"))
    )
    points = profiles.join(
        representatives.select(col("node").alias("doc_id")), "doc_id", "left_semi"
    )
    roots = _find_connected_components(
        sim_join, points, docs.dropna(), slice_load, materialize
    )

    members = join_lookup(
        profiles.select("doc_id", "n_shingles", *_SET_KEY_COLUMNS),
        representatives,
        _SET_KEY_COLUMNS,
        "left",
    )
    component_id = when(is_linkable, coalesce("root", "node")).otherwise(col("doc_id"))
    node = when(is_linkable, col("node"))
    return join_lookup(members, roots, "node", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), node.alias("node")
    )


def _document_cost() -> Column:
    return col("n_shingles") + DOCUMENT_OVERHEAD


def _find_connected_components(
    sim_join: _SimilarityJoin,
    points: DataFrame,
    texts: DataFrame,
    slice_load: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return each linked ``node`` with the ``root`` of its component.

    The first pass compares each slice of a block only with itself and the next slice. This fully
    covers small blocks and connects most of a large duplicate cluster at linear cost. Any missing
    edge has an endpoint outside the block's largest component, and an endpoint that entered the
    block through its index prefix. The second pass compares the smaller of those two sets of
    documents with the whole block, so no edge is lost.
    """
    members = _build_blocks(sim_join, points, materialize)
    members = members.withColumns({"node": col("doc_id"), "host": lit(True)})
    sliced = materialize(slice_blocks(members, "doc_id", _document_cost(), slice_load))
    adjacent_slices = (pmod(col("slice") + offset, col("slices")) for offset in (-1, 1))
    ring_tiles = pair_slices(sliced, array_distinct(array(*adjacent_slices)))
    roots = materialize(
        connected_components(_find_edges(sim_join, ring_tiles, texts, materialize))
    )

    large_blocks = sliced.filter(col("slices") > 3).drop(
        "slice", "host_slices", "slices"
    )
    if large_blocks.isEmpty():
        return roots
    with_roots = join_lookup(large_blocks, roots, "node", "left")
    with_roots = with_roots.withColumn("node", coalesce("root", "node")).drop("root")
    in_index_prefix = _is_in_index_prefix(sim_join, col("rest"))
    component_sizes = with_roots.groupBy("block", "node").agg(
        count("*").alias("docs"), count_if(in_index_prefix).alias("early_docs")
    )
    block_stats = component_sizes.groupBy("block").agg(
        F.max(struct("docs", "node"))["node"].alias("main"),
        (F.sum("early_docs") < F.sum("docs") - F.max("docs")).alias("few_early"),
    )
    is_host = when(col("few_early"), in_index_prefix).otherwise(
        col("node") != col("main")
    )
    flagged = join_lookup(with_roots, block_stats, "block").withColumn("host", is_host)
    flagged = materialize(flagged.select(with_roots.columns))
    tiles = build_covering_tiles(
        slice_blocks(flagged, "doc_id", _document_cost(), slice_load)
    )
    missing_edges = _find_edges(sim_join, tiles, texts, materialize)
    return (
        roots
        if missing_edges.isEmpty()
        else connected_components(missing_edges.union(roots))
    )


def _is_in_index_prefix(sim_join: _SimilarityJoin, suffix_length: Column) -> Column:
    """Check whether ``suffix_length`` shingles are enough to match a set of the same size.

    The smaller set of a similar pair has at least that many remaining at the first shared shingle.
    """
    numerator, denominator = sim_join.threshold.as_integer_ratio()
    return (
        suffix_length * (numerator + denominator) >= col("n_shingles") * 2 * numerator
    )


def _build_blocks(
    sim_join: _SimilarityJoin, points: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Return the members of each block with their set sizes and count vectors.

    ``rest`` is a member's suffix length, counted from the first shingle that assigned it to the
    block. It is an upper bound on the overlap of any pair whose first shared shingle maps to this
    block. A shingle creates a block only if it is in the index prefix of some set.
    """
    suffix_length = col("n_shingles") - col("place")
    in_index_prefix = _is_in_index_prefix(sim_join, suffix_length)
    probes = points.select("*", posexplode("rarest").alias("place", "shingle"))
    blocking_keys = (
        probes.groupBy("shingle")
        .agg(
            F.min(when(in_index_prefix, col("doc_id"))).alias("block"),
            count("*").alias("docs"),
        )
        .filter(col("block").isNotNull() & (col("docs") > 1))
    )
    members = (
        probes.select("shingle", "doc_id", suffix_length.alias("rest"))
        .join(materialize(blocking_keys.select("shingle", "block")), "shingle")
        .groupBy("block", "doc_id")
        .agg(F.max("rest").alias("rest"))
    )
    return materialize(members).join(
        points.select("doc_id", "n_shingles", "counts"), "doc_id"
    )


def _find_edges(
    sim_join: _SimilarityJoin,
    tiles: DataFrame,
    texts: DataFrame,
    materialize: MaterializeFn,
) -> DataFrame:
    """Find candidate pairs in each tile and verify them, joining texts only for the candidates."""
    candidates = map_groups(
        tiles, TILE_KEY_COLUMNS, sim_join.survivors, _CANDIDATE_SCHEMA
    )
    # The spanning edges depend on which tiles share a batch, so a retried task may emit different
    # ones. Materialize them to avoid mixing the output of two attempts.
    return materialize(
        map_groups(
            candidates.join(texts, "doc_id"),
            TILE_KEY_COLUMNS,
            sim_join.verify,
            _EDGE_SCHEMA,
        )
    )


def _build_count_vectors(sets: ShingleSets) -> np.ndarray:
    flat_indices = sets.owners * COUNT_VECTOR_SIZE + sets.cells(COUNT_VECTOR_SIZE)
    counts = np.bincount(flat_indices, minlength=len(sets.sizes) * COUNT_VECTOR_SIZE)
    return counts.astype(np.int32).reshape(-1, COUNT_VECTOR_SIZE)


def _tile_indices(tiles: pa.RecordBatch, starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(starts, np.arange(len(tiles)), "right")


@dataclass(frozen=True)
class _SimilarityJoin:
    """Executor-side steps of the similarity join."""

    width: int
    threshold: Fraction

    @classmethod
    def of(cls, width: int, threshold: float) -> _SimilarityJoin:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must be in (0, 1] and a shingle needs a word"
            )
        return cls(width, Fraction(threshold).limit_denominator(10_000))

    def profile(self, batch: pa.RecordBatch, frequency_ranks: np.ndarray) -> tuple:
        """Compute each set's size, 128-bit fingerprint, count vector and probe prefix."""
        sets = ShingleSets(batch["text"], self.width)
        checksums = []
        for hashes in (sets.hashes, mix_hash64(sets.hashes)):
            cumulative = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
            checksums.append(np.diff(cumulative[sets.bounds]).view(np.int64))

        # Prefix filter: a similar set lacks at most `max_missing` of these shingles, so it must
        # contain at least one of any `max_missing + 1`.
        numerator, denominator = self.threshold.as_integer_ratio()
        max_missing = sets.sizes * (denominator - numerator) // denominator
        frequency_order = np.argsort(
            sets.owners << 8 | frequency_ranks[sets.cells(len(frequency_ranks))],
            kind="stable",
        )
        row_indices, positions = expand_ranges(
            sets.bounds[:-1], np.minimum(max_missing + 1, sets.sizes)
        )
        prefixes = build_list_array(
            sets.hashes[frequency_order[positions]].view(np.int64),
            row_indices,
            len(batch),
        )
        counts = _build_count_vectors(sets).ravel()
        count_vectors = build_list_array(
            counts, np.arange(len(counts)) // COUNT_VECTOR_SIZE, len(batch)
        )
        return batch["doc_id"], sets.sizes, *checksums, count_vectors, prefixes

    def survivors(self, tiles: pa.RecordBatch, starts: np.ndarray) -> Iterator[list]:
        """Yield the rows that are in at least one candidate pair after pruning by overlap bounds."""
        counts = tiles["counts"].flatten().to_numpy().reshape(-1, COUNT_VECTOR_SIZE)
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in self._pairs(
            tiles, starts, *columns_to_numpy(tiles, "n_shingles"), counts
        ):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.select(_CANDIDATE_SCHEMA.names).filter(is_candidate).columns

    def verify(self, tiles: pa.RecordBatch, starts: np.ndarray) -> Iterator[tuple]:
        """Verify candidates and yield an edge from each node to the smallest in its local component."""
        nodes, node_indices = np.unique(
            *columns_to_numpy(tiles, "node"), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for left, right in self._similar(tiles, starts):
            roots = union_components(roots, node_indices[left], node_indices[right])
        is_non_root = roots != np.arange(len(nodes))
        yield nodes[is_non_root], nodes[roots[is_non_root]]

    def neighbours(self, tiles: pa.RecordBatch, starts: np.ndarray) -> Iterator[tuple]:
        """Yield each node's weighted degree in these tiles.

        Pairs within a slice are counted only in its diagonal tile, to avoid double counting.
        """
        nodes, weights, slices, low, high = columns_to_numpy(
            tiles, "node", "weight", "slice", "low", "high"
        )
        degrees = np.zeros(len(tiles), np.int64)
        for left, right in self._similar(tiles, starts):
            should_count = (slices[left] != slices[right]) | (low[left] == high[left])
            np.add.at(degrees, left, weights[right] * should_count)
            np.add.at(degrees, right, weights[left] * should_count)
        yield nodes[degrees > 0], degrees[degrees > 0]

    def _similar(self, tiles: pa.RecordBatch, starts: np.ndarray) -> Iterator[Pairs]:
        """Yield the candidate pairs within each tile whose exact similarity meets the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        sets = ShingleSets(tiles["text"], self.width)
        bitsets = ShingleBitsets(sets, _tile_indices(tiles, starts))
        for left, right in self._pairs(
            tiles, starts, sets.sizes, _build_count_vectors(sets)
        ):
            min_scaled_overlap = numerator * (sets.sizes[left] + sets.sizes[right])
            is_similar = (numerator + denominator) * bitsets.overlaps(
                left, right
            ) >= min_scaled_overlap
            yield left[is_similar], right[is_similar]

    def _pairs(
        self,
        tiles: pa.RecordBatch,
        starts: np.ndarray,
        sizes: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[Pairs]:
        tile_indices = _tile_indices(tiles, starts)
        suffix_lengths = np.minimum(*columns_to_numpy(tiles, "rest"), sizes)
        points = np.column_stack([tile_indices, sizes, suffix_lengths, counts]).astype(
            np.int32
        )
        return RTree(points).self_join(self._may_match)

    def _may_match(
        self, boxes: BoundingBoxes, left: np.ndarray, right: np.ndarray
    ) -> Pairs:
        """Keep the box pairs whose overlap upper bound meets the threshold for their smallest sets."""
        numerator, denominator = self.threshold.as_integer_ratio()
        low, high = boxes
        size_sums = low[left, _SIZE].astype(np.int64) + low[right, _SIZE]
        min_overlap = np.maximum(
            -(-numerator * size_sums // (numerator + denominator)), 1
        )
        mask = (low[left, _TILE] <= high[right, _TILE]) & (
            low[right, _TILE] <= high[left, _TILE]
        )
        mask &= np.minimum(high[left, _REST], high[right, _REST]) >= min_overlap
        left = left[mask]
        right = right[mask]
        min_overlap = min_overlap[mask]
        mask = (
            np.minimum(high[left, _COUNTS], high[right, _COUNTS]).sum(axis=1)
            >= min_overlap
        )
        return left[mask], right[mask]
