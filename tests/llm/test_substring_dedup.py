"""Tests for token-level substring deduplication, against a brute-force reference."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from footwatch.llm import queries
from footwatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    TextRows,
    Writer,
    make_documents,
    with_clashing_columns,
    tokenize,
)


def brute_force(texts: TextRows, length: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts, key=lambda row: row[0]):
        tokens = tokenize(text)
        windows = [
            " ".join(tokens[i : i + length]) for i in range(len(tokens) - length + 1)
        ]
        removed_mask = np.zeros(len(tokens), bool)
        for start, window in enumerate(windows):
            if window in seen:
                removed_mask[start : start + length] = True
        seen.update(windows)
        bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        deduped_text = " ".join(
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        )
        results[doc_id] = (
            len(tokens),
            int(removed_mask.sum()),
            list(zip(bounds[::2], bounds[1::2])),
            deduped_text,
        )
    return results


def assert_matches_brute_force(spark, texts: TextRows, length: int, **options) -> None:
    docs = with_clashing_columns(make_documents(spark, texts))
    rows = remove_repeated_passages(docs, length, **options).collect()
    assert len(rows) == len(texts)
    assert {row[0]: row[1:] for row in rows} == brute_force(texts, length)


@pytest.mark.parametrize(
    ("length", "max_variants"), [(50, 256), (50, 3), (12, 10_000), (1, 256)]
)
def test_overlapping_passages_match_brute_force(spark, length, max_variants):
    writer = Writer(length)
    texts = writer.numbered(writer.patchwork(200, 160))
    assert_matches_brute_force(spark, texts, length, max_variants=max_variants)


def test_handles_ambiguous_anchors_from_tiny_vocabulary(spark):
    writer = Writer(5, vocabulary=2)
    texts = writer.numbered(
        writer.text(writer.random.randint(5, 40)) for _ in range(300)
    )
    assert_matches_brute_force(spark, texts, 14, max_variants=10_000)


def test_ignores_whitespace_respects_case_and_keeps_within_document_repeats(spark):
    passage = Writer(1).text(50)
    texts = [
        (1, f"{passage} {passage}"),
        (2, "\t" + passage.replace(" ", " \r\n\x0b\x0c")),
        (3, passage.upper()),
        (4, passage.rsplit(" ", 1)[0]),
        (5, passage.replace(" ", "\xa0", 1)),
    ]
    result_df = remove_repeated_passages(make_documents(spark, texts)).select(
        "doc_id", "n_removed"
    )
    assert dict(result_df.collect()) == {1: 0, 2: 50, 3: 0, 4: 0, 5: 0}


def test_handles_null_empty_periodic_and_very_long_texts(spark):
    writer = Writer(2)
    long_text = writer.text(130_000)
    edge_cases = [None, "", " \n", "a " * 49, "a " * 50, "a " * 3000, "x" * 600_000]
    assert_matches_brute_force(
        spark,
        writer.numbered([*edge_cases, long_text, writer.edited(long_text, 2000)]),
        50,
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    text = Writer(4).text(70)
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text)]
    result_df = remove_repeated_passages(make_documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert result_df.orderBy("doc_id").collect() == [
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 70),
        (2, 70),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_query_counts_and_hashes_match_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    texts = (
        queries.read_table(spark, input_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert {
        row[0]: row[1:] for row in queries.repeated_passages(spark, input_dir).collect()
    } == {
        doc_id: (n_tokens, n_removed, hashlib.sha256(deduped_text.encode()).hexdigest())
        for doc_id, (n_tokens, n_removed, _, deduped_text) in brute_force(
            texts, 50
        ).items()
    }
