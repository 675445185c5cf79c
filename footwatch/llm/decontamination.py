"""Detect benchmark contamination in a corpus, even if numbers, names or units were substituted.

Documents and benchmark items are converted to templates, and sliding windows over the templates are
joined on their hashes. Windows that match at the same offset form an alignment. An alignment is
consistent if each slot value in the item maps to one value in the document and distinct names stay
distinct. This separates a question with new parameters from a text that only shares its phrasing.

A Bloom filter of bounded size prunes nearly all corpus windows before the join. It has no false
negatives, regardless of the benchmark size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)

from footwatch.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    build_record_batch,
    checkpoint_and_cleanup,
    chunk_text_batches,
)
from footwatch.llm.templates import (
    NAME,
    PRONOUN,
    TYPE_BITS,
    TemplateBatch,
    TemplateWindows,
)
from footwatch.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small

MAX_FILTER_WORDS = 1 << 22

# The six key bits starting at each of these offsets select one bit in a Bloom filter word.
_BLOOM_HASH_SHIFTS = (34, 40, 46, 52)
_WINDOW_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("key", "wording", "owner", "at", "width")),
        *((name, pa.int64()) for name in ("first_word", "last_word", "n_words")),
        ("slots", pa.list_(pa.int64())),
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_matched_words: int = 13,
    min_item_words: int = 5,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    A document contains an item if windows that match verbatim, or in a consistent alignment, cover
    at least ``min_matched_words`` of the item or all of it. Case, punctuation and whitespace are
    ignored. The output columns are ``doc_id``, ``item_id``, ``matched_words``, ``coverage`` (the
    matched fraction of the item, from 0 to 1) and ``verbatim`` (false if a slot value was
    substituted). A substituted value may have a different word count, as when "Tom" becomes
    "Mary Jane" or "3" becomes "twenty-five".

    An item shorter than ``window`` is treated as a single window. Items with fewer than
    ``min_item_words`` words are too short to indicate contamination and never match; neither do
    null texts or documents with a null id. Duplicate rows count once, and other columns are
    ignored. Texts are never truncated, items with identical text are all reported, and the result
    is empty if either input is empty.
    """
    items = benchmark.select("item_id", "text", xxhash64("text").alias("item"))

    def has_expected_width(windows: TemplateWindows) -> np.ndarray:
        return (
            np.minimum(windows.template.cells.counts, window)[windows.owners]
            == windows.width
        )

    all_widths = range(min(min_item_words, window), window + 1)
    item_windows = _extract_windows(
        items.select("item", "text").distinct(), all_widths, has_expected_width
    )
    item_windows = checkpoint_and_cleanup(
        item_windows.filter(col("n_words") >= min_item_words)
    )
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    bloom = _build_bloom_filter(item_windows, sum(counts_by_width.values()))
    doc_windows = _extract_windows(
        select_id_and_text(docs).dropna(),
        list(counts_by_width),
        lambda windows: _probe_bloom_filter(bloom, windows.keys),
    )

    # Hint the join strategy, since Spark would estimate the windows' size from the far smaller texts.
    strategy = (
        "broadcast"
        if sum(counts_by_width.values()) <= MAX_BROADCAST_ROWS
        else "shuffle_hash"
    )
    aligned_words = _align_words(
        doc_windows.alias("doc").join(item_windows.hint(strategy).alias("item"), "key")
    )
    matches = aligned_words.groupBy("doc_id", "item", "n_words").agg(
        count("*").alias("matched_words"), bool_and("verbatim").alias("verbatim")
    )
    coverage = col("matched_words") / col("n_words")
    return (
        matches.filter(col("matched_words") >= least("n_words", lit(min_matched_words)))
        .join(items.select("item", "item_id").distinct(), "item")
        .select(
            "doc_id", "item_id", "matched_words", coverage.alias("coverage"), "verbatim"
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated_ids = checkpoint_and_cleanup(
        find_contamination(docs, benchmark).select("doc_id").distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_ids), "doc_id", "left_anti"
    ).select(docs["*"])


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    selector: Callable[[TemplateWindows], np.ndarray],
) -> DataFrame:
    """Extract the template windows chosen by ``selector`` from rows with an id and a ``text``."""

    def extract_partition(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches):
            templates = TemplateBatch(chunk["text"])
            for windows in (
                group for width in widths for group in templates.windows(width)
            ):
                selected = windows.take(selector(windows))
                starts, ends = (
                    selected.word_ranges() - templates.words.bounds[selected.owners]
                )
                yield build_record_batch(
                    _WINDOW_SCHEMA,
                    selected.keys,
                    templates.wordings(selected),
                    chunk[0].take(selected.owners),
                    templates.positions(selected),
                    np.full(len(starts), selected.width),
                    starts,
                    ends - 1,
                    templates.words.counts[selected.owners],
                    selected.slots(),
                )

    return map_batches(texts, extract_partition, _WINDOW_SCHEMA)


def _align_words(window_matches: DataFrame) -> DataFrame:
    """Return each item word matched by a document, and whether the match is verbatim.

    An alignment has at most a few windows per item word, so the ``collect_list`` size is bounded.
    """
    slot_pairs = arrays_zip(
        col("item.slots").alias("old"), col("doc.slots").alias("new")
    )
    match_struct = struct(
        sequence("item.first_word", "item.last_word").alias("words"),
        (col("doc.wording") == col("item.wording")).alias("verbatim"),
        slot_pairs.alias("pairs"),
    )
    alignments = window_matches.groupBy(
        col("doc.owner").alias("doc_id"),
        col("item.owner").alias("item"),
        "item.n_words",
        col("doc.at") - col("item.at"),
    ).agg(collect_list(match_struct).alias("hits"))
    return (
        alignments.withColumn(
            "consistent", _is_consistent_mapping(array_distinct(flatten("hits.pairs")))
        )
        .select("doc_id", "item", "n_words", "consistent", inline("hits"))
        .filter(col("consistent") | col("verbatim"))
        .withColumn("word", explode("words"))
        .groupBy("doc_id", "item", "n_words", "word")
        .agg(bool_or("verbatim").alias("verbatim"))
    )


def _is_consistent_mapping(slot_pairs: Column) -> Column:
    """Check that the distinct (old, new) slot pairs form a function that is one-to-one on names."""

    def has_unique_values(side: str, type_filter: Callable[[Column], Column]) -> Column:
        values = F.filter(
            slot_pairs[side], lambda value: type_filter(value.bitwiseAND(TYPE_BITS))
        )
        return size(values) == size(array_distinct(values))

    # Pronouns are exempt because "her" can validly map to both "his" and "him".
    return has_unique_values("old", lambda kind: kind != PRONOUN) & has_unique_values(
        "new", lambda kind: kind == NAME
    )


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    bloom = np.zeros(
        min(1 << (4 * num_windows).bit_length(), MAX_FILTER_WORDS), np.int64
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    word_index = col("key").bitwiseAND(len(bloom) - 1).alias("place")
    filter_words = (
        windows.groupBy(word_index).agg(bit_or(expr(mask_expr)).alias("bits")).toArrow()
    )
    bloom[filter_words["place"].to_numpy()] = filter_words["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    filter_words = bloom[keys & (len(bloom) - 1)]
    candidates = np.flatnonzero(filter_words)
    for shift in _BLOOM_HASH_SHIFTS:
        candidates = candidates[
            filter_words[candidates] >> (keys[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates
