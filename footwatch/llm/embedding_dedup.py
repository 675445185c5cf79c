"""Exact near-duplicate clustering of embeddings using dual-tree traversal of cover trees.

The top level is distributed across the cluster. Each label is partitioned into Voronoi cells around
a few centres, and a vector's *primary* cell is that of its nearest centre. The vector is also
*replicated* to every later cell where the triangle inequality cannot rule out a match. Cells are
split into tiles of bounded size, and cover trees find the similar pairs within each tile.
Well-clustered vectors need few replicas. Unstructured high-dimensional vectors are the worst case
for any exact method, and the cost is then quadratic in the number of vectors per label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from footwatch.llm.arrays import union_components
from footwatch.llm.batches import (
    map_groups,
    build_list_array,
    columns_to_numpy,
    checkpoint_and_cleanup,
)
from footwatch.llm.covertree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    pairwise_cosines,
)
from footwatch.llm.tiles import TILE_KEY_COLUMNS, build_covering_tiles, slice_blocks
from footwatch.operators.fraud.components import connected_components
from footwatch.operators.joins import join_lookup

MAX_CENTRES = 1024

_CELL_ASSIGNMENT_SCHEMA = pa.schema(
    [("node", pa.int64()), ("cells", pa.list_(pa.int64()))]
)
_TILE_RESULT_SCHEMA = pa.schema(
    [("node", pa.int64()), ("root", pa.int64()), ("neighbours", pa.int64())]
)


def find_embedding_components(
    embeddings: DataFrame, min_cosine: float = 0.98, slice_rows: int = 1024
) -> DataFrame:
    """Find connected components of near-duplicate vectors within each ``label``.

    Two vectors are linked if their cosine similarity, in double precision, is at least
    ``min_cosine`` (inclusive). Returns one row per input row: ``vec_id``, ``n_links`` (the number
    of other rows linked directly), ``component_id`` (the smallest id in the component) and ``kept``
    (whether ``vec_id`` equals ``component_id``). Other columns are ignored. A task compares two
    slices of about ``slice_rows`` vectors at a time; this setting does not affect the result.

    A row has no links if its id, label or ``embedding`` is null, or if the vector is empty, all
    zeros, or has a null or non-finite element. Vectors of different dimensions are never linked.
    Duplicate rows are preserved and count as links of each other. Empty input gives empty output.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    is_valid &= col("vec_id").isNotNull() & col("label").isNotNull()
    rows = embeddings.select(
        col("vec_id").cast("long"),
        "label",
        when(is_valid, col("embedding")).alias("embedding"),
    )

    # Deduplicate identical vectors into one node, weighted by their row count.
    dedup_keys = ["label", "embedding"]
    node_aggs = F.min("vec_id").alias("node"), count("*").alias("weight")
    nodes = checkpoint_and_cleanup(
        rows.filter(col("embedding").isNotNull()).groupBy(dedup_keys).agg(*node_aggs)
    )
    cells = _assign_cells(nodes, chord_distance(min_cosine), slice_rows)
    members = cells.select("node", posexplode("cells").alias("place", "block"))
    members = members.select("node", "block", (col("place") == 0).alias("host"))
    sliced = slice_blocks(members, "node", lit(1), slice_rows).join(
        nodes.drop("label"), "node"
    )

    def search_tiles(tiles: pa.RecordBatch, starts: np.ndarray) -> Iterator[tuple]:
        for tile in _split_groups(tiles, starts):
            yield from _search_tile(tile, min_cosine)

    tile_results = checkpoint_and_cleanup(
        map_groups(
            build_covering_tiles(sliced),
            TILE_KEY_COLUMNS,
            search_tiles,
            _TILE_RESULT_SCHEMA,
        )
    )
    degrees = tile_results.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    roots = connected_components(tile_results.select("node", "root"))
    node_results = nodes.join(degrees, "node", "left").join(roots, "node", "left")
    n_links = coalesce("neighbours", lit(0)) + coalesce(col("weight") - 1, lit(0))
    component_id = coalesce("root", "node", "vec_id")
    return join_lookup(rows, node_results, dedup_keys, "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _assign_cells(nodes: DataFrame, max_distance: float, slice_rows: int) -> DataFrame:
    """Return each node's ``cells`` as centre ids: the primary cell first, then the replica cells."""
    space_keys = ["label", "dimensions"]
    nodes = nodes.select(
        "node", "embedding", "label", size("embedding").alias("dimensions")
    )
    num_partitions = ceil(count("*") / slice_rows).alias("parts")
    spaces = nodes.groupBy(space_keys).agg(F.min("node").alias("space"), num_partitions)
    nodes = join_lookup(nodes, spaces, space_keys).withColumn("lot", xxhash64("node"))

    bucket = pmod("lot", least("parts", lit(MAX_CENTRES)))
    sampled_centre = min_by(struct("node", "embedding"), "lot").alias("drawn")
    partition_ids = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    centres = nodes.groupBy("space", "parts", bucket).agg(sampled_centre)
    centres = centres.select(
        "space", partition_ids, "drawn.*", lit(True).alias("is_centre")
    )
    points = nodes.select(
        "space", pmod("lot", "parts"), "node", "embedding", lit(False)
    )

    def assign_batch(batch: pa.RecordBatch, starts: np.ndarray) -> Iterator[tuple]:
        for partition in _split_groups(batch, starts):
            yield _compute_cells(partition.sort_by("node"), max_distance)

    return checkpoint_and_cleanup(
        map_groups(
            centres.union(points),
            ["space", "part"],
            assign_batch,
            _CELL_ASSIGNMENT_SCHEMA,
        )
    )


def _compute_cells(partition: pa.RecordBatch, max_distance: float) -> tuple:
    """Compute the primary and replica cells of each point in a partition.

    A link into another cell must cross the hyperplane that bisects the two centres, so only points
    within ``max_distance`` of that hyperplane are replicated.
    """
    vectors, (ids, is_centre) = _to_scaled_vectors(partition), columns_to_numpy(
        partition, "node", "is_centre"
    )
    centres = vectors[is_centre]
    points = vectors[~is_centre]
    similarities = pairwise_cosines(points, centres)
    primary_cell = similarities.argmax(axis=1)
    margins = similarities.max(axis=1, keepdims=True) - similarities
    in_range = (
        margins
        <= max_distance
        * chord_distance(pairwise_cosines(centres, centres))[primary_cell]
        + DISTANCE_TOLERANCE
    )
    point_indices, cell_indices = np.nonzero(
        in_range & (np.arange(len(centres)) >= primary_cell[:, None])
    )
    return ids[~is_centre], build_list_array(
        ids[is_centre][cell_indices], point_indices, len(points)
    )


def _search_tile(tile: pa.RecordBatch, min_cosine: float) -> Iterator[tuple]:
    """Yield each linked node with its component root and total neighbour weight within the tile."""
    tile = tile.sort_by([("slice", "ascending"), ("node", "ascending")])
    ids, weights, slices, low, high = columns_to_numpy(
        tile, "node", "weight", "slice", "low", "high"
    )
    left_rows = np.flatnonzero(slices == low)
    right_rows = np.flatnonzero(slices == high)
    if len(ids) < 2 or not len(left_rows) or not len(right_rows):
        return
    vectors = _to_scaled_vectors(tile)
    is_self_join = low[0] == high[0]
    min_radius = chord_distance(min_cosine) / 2
    left_tree = CoverTree(vectors[left_rows], min_radius)
    right_tree = (
        left_tree if is_self_join else CoverTree(vectors[right_rows], min_radius)
    )

    degrees = -weights * is_self_join
    roots = np.arange(len(ids))
    for match in left_tree.matches(right_tree, min_cosine):
        left = (left_rows, match.left_level, match.left)
        right = (right_rows, match.right_level, match.right)
        directions = [(left, right)] if is_self_join else [(left, right), (right, left)]
        for (rows, level, nodes), (other_rows, other_level, other_nodes) in directions:
            other_weights = np.bincount(other_level.node_of, weights[other_rows])[
                other_nodes
            ]
            increments = np.bincount(nodes, other_weights, len(level.centres))[
                level.node_of
            ]
            degrees[rows] += increments.astype(np.int64)
            centres = rows[level.centres]
            other_centres = other_rows[other_level.centres]
            roots = union_components(
                roots, rows[increments > 0], centres[level.node_of[increments > 0]]
            )
            roots = union_components(roots, centres[nodes], other_centres[other_nodes])
    is_linked = degrees > 0
    yield ids[is_linked], ids[roots[is_linked]], degrees[is_linked]


def _split_groups(
    batch: pa.RecordBatch, starts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    return (batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)]))


def _to_scaled_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as float64 vectors, each scaled by a power of two to avoid overflow."""
    vectors = (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
