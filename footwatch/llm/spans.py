"""Removal of document spans that an operator has flagged."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from footwatch.llm.arrays import merge_spans
from footwatch.llm.batches import (
    map_texts,
    build_list_array,
    columns_to_numpy,
    checkpoint_and_cleanup,
    flatten_list_array,
)
from footwatch.llm.tokens import to_byte_strings

SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
SPANS_SCHEMA = pa.schema([("doc_id", pa.int64()), *SPAN_TYPE])


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    tokenize: Callable[[bytes], Sequence],
    detokenize: Callable[[list[Sequence]], bytes],
) -> DataFrame:
    """Remove ``spans`` (``doc_id``, ``start``, ``end``), given as token offsets, from the texts.

    ``tokenize`` splits a text's bytes into tokens of any kind, such as words or bytes, and
    ``detokenize`` joins the remaining token slices back into bytes. Returns every document with
    its token count ``n_units``, ``n_removed``, the merged removed ``spans`` and the ``kept`` bytes.
    """
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n_units", pa.int64()),
            ("n_removed", pa.int64()),
            ("spans", pa.list_(SPAN_TYPE)),
            ("kept", pa.binary()),
        ]
    )

    def remove_from_batch(batch: pa.RecordBatch) -> tuple:
        tokenized = [tokenize(raw) for raw in to_byte_strings(batch["text"])]
        token_counts = np.array([len(tokens) for tokens in tokenized])
        doc_indices, flat_spans = flatten_list_array(batch["spans"])
        starts, ends = (
            np.minimum(offsets, token_counts[doc_indices])
            for offsets in columns_to_numpy(flat_spans, "start", "end")
        )
        is_nonempty = starts < ends
        doc_indices, starts, ends = merge_spans(
            doc_indices[is_nonempty], starts[is_nonempty], ends[is_nonempty]
        )

        doc_offsets = np.searchsorted(
            doc_indices, np.arange(len(tokenized) + 1)
        ).tolist()
        cleaned_texts = []
        for tokens, lo, hi in zip(tokenized, doc_offsets, doc_offsets[1:]):
            keep_ranges = zip(
                [0, *ends[lo:hi].tolist()], [*starts[lo:hi].tolist(), len(tokens)]
            )
            cleaned_texts.append(
                detokenize([tokens[start:end] for start, end in keep_ranges])
            )
        removed_counts = np.bincount(doc_indices, ends - starts, len(tokenized)).astype(
            np.int64
        )
        merged_spans = pa.StructArray.from_arrays(
            [starts, ends], fields=list(SPAN_TYPE)
        )
        return (
            batch["doc_id"],
            token_counts,
            removed_counts,
            build_list_array(merged_spans, doc_indices, len(tokenized)),
            cleaned_texts,
        )

    # A document has no more spans than tokens, so the collected list is bounded by its length.
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return map_texts(
        docs.join(checkpoint_and_cleanup(spans_by_doc), "doc_id", "left"),
        remove_from_batch,
        schema,
    )
