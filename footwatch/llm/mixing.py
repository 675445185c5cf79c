"""Mix sources to target weights by upsampling and downsampling their documents.

Only built-in DataFrame functions are used. Sampling rates are computed on a table aggregated to
one row per source, and the texts are never shuffled as long as that table can be broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from footwatch.llm.batches import checkpoint_and_cleanup
from footwatch.llm.sampling import hash_uniform
from footwatch.operators.joins import broadcast_if_small

Weights = Mapping[str | None, float] | Sequence[float]


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words (0 if null), checkpointed."""
    word_count = regexp_count(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+"))
    return checkpoint_and_cleanup(
        docs.select("doc_id", "source", word_count.cast("long").alias("size"))
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 4.0,
    num_seeds: int = 16,
) -> DataFrame:
    """Return one row per source with ``source_size``, ``target``, sampling ``rate`` and ``seed``.

    ``budget`` times the total word count is allocated to sources by weight. Each target is capped
    at ``max_rate`` times the source size, and the excess is redistributed to the other sources by
    weight. ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a
    sequence cycled over the sources in code point order. Null is a separate source and sorts last.
    A source with no words gets rate 0, and an empty input gives an empty plan.

    A few long documents can push a small source far from its target, so each source uses whichever
    of ``num_seeds`` hash seeds minimizes its sampling error. Ties go to the lowest seed.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_rate) < 0 or num_seeds < 1:
        raise ValueError(
            "a mix needs weights and a seed, and no negative weight, budget or rate"
        )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = _compute_sampling_rates(_attach_weights(sources, weights), budget, max_rate)

    rate = col("rate")
    seed_errors = [
        F.abs(F.sum(col("size") * _sample_copy_count(rate, lit(seed))) - col("target"))
        for seed in range(num_seeds)
    ]
    return checkpoint_and_cleanup(
        _join_sources(doc_sizes, rates)
        .groupBy(*rates.columns)
        .agg(array(*seed_errors).alias("misses"))
        .withColumn(
            "seed", (array_position("misses", array_min("misses")) - 1).cast("int")
        )
        .drop("misses")
    )


def count_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row as a ``doc`` struct with its source's plan columns and a ``copies`` count.

    The count is the floor of the rate, plus one with probability equal to its fractional part.
    Sampling hashes ``doc_id``, so it is deterministic across runs, and rows with duplicate or null
    ids get the same random value.
    """
    nested_docs = docs.select("doc_id", "source", struct("*").alias("doc"))
    copies = _sample_copy_count(col("rate"), col("seed"))
    return _join_sources(nested_docs, plan).select(
        "doc", *plan.columns, copies.alias("copies")
    )


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the plan, emitting one row per copy with a 1-based ``copy`` index.

    All input columns are preserved, except that an existing ``copy`` column is replaced.
    """
    sampled = count_copies(docs.drop("copy"), plan).filter(col("copies") > 0)
    return sampled.select("doc.*", explode(sequence(lit(1), "copies")).alias("copy"))


def _sample_copy_count(rate: Column, seed: Column) -> Column:
    return floor(rate) + (hash_uniform("doc_id", seed) < rate - floor(rate)).cast(
        "long"
    )


def _attach_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Checkpoint the sources and return them with a ``weight`` column."""
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return checkpoint_and_cleanup(
            sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
        )

    # Number the sources within each range partition to avoid moving them all to a single task.
    # The low 33 bits of monotonically_increasing_id are the row index within the partition.
    index_columns = {
        "part": spark_partition_id(),
        "row": monotonically_increasing_id() % (1 << 33),
    }
    ordered = checkpoint_and_cleanup(
        sources.orderBy(col("source").asc_nulls_last()).withColumns(index_columns)
    )
    counts = dict(ordered.groupBy("part").count().collect())
    offsets = accumulate(
        (counts.get(partition, 0) for partition in range(max(counts, default=0))),
        initial=0,
    )
    global_index = get(lit(list(offsets)), "part") + col("row")
    weight_cycle = lit([float(weight) for weight in weights])
    return ordered.withColumn(
        "weight", get(weight_cycle, (global_index % len(weights)).cast("int"))
    )


def _compute_sampling_rates(
    sources: DataFrame, budget: float, max_rate: float
) -> DataFrame:
    """Compute targets and rates by water-filling: uncapped sources share the remaining budget."""
    size = col("source_size")
    weight = col("weight")
    cap = when(weight > 0, size * float(max_rate)).otherwise(0.0)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum(size) * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_words_per_weight = sources.agg(
            remaining_budget / F.sum(when(~is_capped, weight))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(cap, weight * words_per_weight)
    rate = coalesce(try_divide(target, size), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(sources.withColumnRenamed("source", "planned"))
    return df.join(lookup, col("source").eqNullSafe(col("planned"))).drop("planned")
