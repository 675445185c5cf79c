"""Helpers for running NumPy code on size-bounded Arrow batches and checkpointing the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from footwatch.llm.arrays import run_start_mask
from footwatch.llm.tokens import to_byte_buffer
from footwatch.session import default_settings
from footwatch.sources.folders import materialize

# Intermediate arrays use tens of bytes per byte of text and should fit in the CPU cache.
TEXT_CHUNK_BYTES = 1 << 19
ARROW_BATCH_BYTES = 1 << 22

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Batches = Iterator[pa.RecordBatch]


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # A DataFrame captures this setting at creation, not at execution, so create a new one.
        return materialize(df.select("*"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid collisions with an operator's own columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def apply_text_udf(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in small chunks of complete texts."""
    _limit_arrow_batch_size(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        results = [func(texts[chunk_slice]) for chunk_slice in _chunk_slices(texts)]
        return pa.concat_arrays(results or [pa.array([], return_type)])

    return arrow_udf(apply, from_arrow_type(return_type))(text)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing batches with ``schema``."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to chunks of rows sized by ``text``, producing the columns of ``schema``."""

    def apply(batches: Batches) -> Batches:
        return (
            build_record_batch(schema, *func(chunk))
            for chunk in chunk_text_batches(batches)
        )

    return map_batches(df, apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Sequence]],
    schema: pa.Schema,
    tasks: int | None = None,
) -> DataFrame:
    """Group rows by integer ``keys`` and apply ``func`` to batches of complete groups.

    ``func`` receives a batch and the start index of each group in it, and yields columns matching
    ``schema``. The caller is responsible for bounding the group size. If ``tasks`` is set, rows are
    partitioned by the first key modulo ``tasks``, which is more even than hash partitioning.
    """

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(run_start_mask(*columns_to_numpy(batch, *keys)))

    def rebatch_by_group(batches: Batches) -> Batches:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            combined = pa.concat_batches([*pending, batch])
            last_group_start = find_group_starts(combined)[-1]
            pending = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
        yield from pending

    def apply(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches):
            for columns in func(batch, find_group_starts(batch)):
                yield build_record_batch(schema, *columns)

    if tasks is None:
        partitioned_df = df.repartition(*keys)
    else:
        partitioned_df = df.repartitionById(
            tasks, pmod(keys[0], lit(tasks)).cast("int")
        )
    return map_batches(partitioned_df.sortWithinPartitions(*keys), apply, schema)


def chunk_text_batches(batches: Batches) -> Batches:
    """Split batches into chunks of about ``TEXT_CHUNK_BYTES`` of text, on row boundaries."""
    for batch in batches:
        yield from (batch[chunk_slice] for chunk_slice in _chunk_slices(batch["text"]))


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def build_record_batch(schema: pa.Schema, *columns: Sequence) -> pa.RecordBatch:
    """Build a record batch from one array or list per schema field."""
    arrays = [
        pa.array(values, field.type)
        for field, values in zip(schema, columns, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def build_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by ``row_indices``."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, pa.RecordBatch]:
    """Flatten lists of structs, returning the parent row indices and the structs as a batch."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(list_array)), lengths)
    return row_indices, pa.RecordBatch.from_struct_array(list_array.flatten())


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    offsets = to_byte_buffer(texts)[1]
    boundaries = [
        *np.flatnonzero(run_start_mask(offsets[:-1] // TEXT_CHUNK_BYTES)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``ARROW_BATCH_BYTES`` unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(ARROW_BATCH_BYTES))
