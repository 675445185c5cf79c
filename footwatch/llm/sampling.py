"""Deterministic sampling: held-out folds and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, crc32, lit, shiftrightunsigned, xxhash64

from footwatch.llm.batches import checkpoint_and_cleanup
from footwatch.operators.joins import broadcast_if_small, join_lookup


def hash_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def in_fold(key_col: str, fold: int, folds: int) -> Column:
    """Return whether the key string's CRC-32 modulo ``folds`` is ``fold``. False for a null key."""
    return (crc32(col(key_col).cast("string")) % folds).eqNullSafe(fold)


def sample_doc_ids(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct ``doc_id`` values by hash."""
    doc_ids = docs.select("doc_id").dropna()
    return _sample_by_priority(doc_ids.distinct(), lit(doc_ids.count()), max_rows)


def balanced_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct (``doc_id``, ``label``) rows, roughly class-balanced.

    Rare labels keep all their rows. Any prefix of the sample ordered by ``priority`` is also
    balanced, and ``weight`` is the number of input rows that a sampled row represents. Rows with
    a null are dropped.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    label_counts = labels.groupBy("label").agg(count("*").alias("label_rows"))
    sample = _sample_by_priority(
        join_lookup(labels, label_counts, "label"), col("label_rows"), max_rows
    )
    sample_counts = sample.groupBy("label").agg(count("*").alias("taken"))
    weight = col("label_rows") / col("taken")
    return sample.join(sample_counts, "label").select(
        "doc_id", "label", "priority", weight.alias("weight")
    )


def attach_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a bounded sample, then repartition and checkpoint the result."""
    joined = docs.select("doc_id", "text").join(
        broadcast_if_small(checkpoint_and_cleanup(sample)), "doc_id"
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return checkpoint_and_cleanup(
        joined.repartition(num_partitions, "doc_id").distinct()
    )


def _sample_by_priority(
    df: DataFrame, population_size: Column, max_rows: int
) -> DataFrame:
    """Return at most ``max_rows`` rows with the lowest hash-based ``priority``.

    The priority approximates a row's rank in its population, so most rows can be filtered out
    before the sort.
    """
    ranked = df.withColumn(
        "priority", hash_uniform("doc_id", lit("sample")) * population_size
    )
    candidates = ranked.filter(col("priority") < 2 * max_rows + 100)
    return checkpoint_and_cleanup(
        candidates.orderBy("priority", *df.columns).limit(max_rows)
    )
