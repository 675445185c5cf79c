"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths halve
with each iteration, the number of edges never grows, and no step collects a node's neighbours
into a single list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from footwatch.functions.measures import row_count
from footwatch.operators.joins import join_lookup
from footwatch.sources.folders import IterationStore, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns, one for each endpoint of an undirected edge.
    """
    endpoint_cols = input_edges.columns
    edges = materialize(
        input_edges.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
        .filter(col("high") != col("low"))
        .distinct()
    )
    # A leaf inherits the root of its one smaller neighbour, so exclude leaves from the iterations.
    iteration_store = IterationStore(input_edges.sparkSession)
    core_edges = iteration_store.save(
        join_lookup(edges, _find_non_star_nodes(edges), "high", "left_semi")
    )
    while not _find_non_star_nodes(core_edges).isEmpty():
        core_edges = iteration_store.save(_small_star(_large_star(core_edges)))

    node = explode(array("high", "low")).alias("node")
    edges_with_root = join_lookup(edges, core_edges.toDF("low", "root"), "low", "left")
    return edges_with_root.select(
        node, coalesce("root", "low").alias("root")
    ).distinct()


def _find_min_neighbour(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        join_lookup(edges, _find_min_neighbour(edges, "low"), "low", "left")
        .select("high", coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        join_lookup(edges, _find_min_neighbour(edges, "high"), "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes with a smaller neighbour and degree > 1; if none, every component is a star."""
    return (
        edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(row_count("degree"), F.max("is_high").alias("is_high"))
        .filter((col("is_high") == 1) & (col("degree") > 1))
        .select(col("node").alias("high"))
    )
