"""Tests for byte-level substring deduplication, against a brute-force reference."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footwatch.llm import queries, suffix_dedup
from footwatch.llm.multikey import ByteStrings
from footwatch.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import TextRows, Writer, make_documents, with_clashing_columns


def brute_force(texts: TextRows, length: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts, key=lambda row: row[0]):
        encoded = (text or "").encode()
        removed_mask = np.zeros(len(encoded), bool)
        for start in range(len(encoded) - length + 1):
            if encoded[start : start + length] in seen:
                removed_mask[start : start + length] = True
            seen.add(encoded[start : start + length])
        bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        deduped_bytes = np.frombuffer(encoded, np.uint8)[~removed_mask].tobytes()
        results[doc_id] = (
            len(encoded),
            int(removed_mask.sum()),
            list(zip(bounds[::2], bounds[1::2])),
            deduped_bytes,
        )
    return results


def assert_matches_brute_force(spark, texts: TextRows, length: int, **options) -> None:
    docs = with_clashing_columns(make_documents(spark, texts))
    rows = remove_repeated_bytes(docs, length, **options).collect()
    assert len(rows) == len(texts)
    assert {row[0]: row[1:] for row in rows} == brute_force(texts, length)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("\0ab", max_size=30).map(str.encode), max_size=40),
    st.integers(0, 20),
)
def test_multikey_quicksort_matches_builtin_sort(suffixes, prefix_length):
    values = [b"a" * prefix_length + suffix for suffix in suffixes]
    sizes = np.array([len(value) for value in values], np.int64)
    data = np.frombuffer(b"".join(values), np.uint8)
    order, lcp_array = ByteStrings(data, np.cumsum(sizes) - sizes, sizes).sort()
    sorted_values = [values[index] for index in order]
    assert sorted_values == sorted(values)
    for previous, current, lcp in zip(sorted_values, sorted_values[1:], lcp_array[1:]):
        assert previous[:lcp] == current[:lcp]
        assert lcp == len(previous) or previous[lcp] != current[lcp]


@pytest.mark.parametrize("length", [8, 33, 100])
def test_overlapping_repeats_match_brute_force(spark, length):
    writer = Writer(length, letters="abcé語\0")
    assert_matches_brute_force(
        spark, writer.numbered(writer.patchwork(150, 60)), length, bucket_bytes=4000
    )


def test_repeat_must_reach_min_length_within_one_document(spark):
    passage = Writer(1).text(60)[:100]
    texts = [
        (1, f"<{passage}>"),
        (2, passage[:99]),
        (3, passage[99:]),
        (4, f"({passage})"),
    ]
    result_df = remove_repeated_bytes(make_documents(spark, texts)).select(
        "doc_id", "n_removed"
    )
    assert dict(result_df.collect()) == {1: 0, 2: 0, 3: 0, 4: 100}


def test_handles_null_empty_periodic_and_very_long_texts(spark):
    writer = Writer(2)
    long_text = writer.text(120_000)
    edge_cases = [
        None,
        "",
        " ",
        "a" * 100,
        "b" * 101,
        "a" * 700_000,
        "xy" * 400,
        long_text,
        long_text[9:] + long_text,
    ]
    assert_matches_brute_force(spark, writer.numbered(edge_cases), 100)


@pytest.mark.parametrize(
    "limits", [{}, {"MAX_SPLITTERS": 3, "FANOUT": 4, "MAX_SORTING_TASKS": 5}]
)
def test_handles_skewed_passage_spanning_multiple_buckets(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    writer = Writer(3)
    passage = writer.text(40)[:104]
    texts = [f"{writer.text(6)}{passage}{writer.text(6)}" for _ in range(1500)]
    assert_matches_brute_force(spark, writer.numbered(texts), 100, bucket_bytes=6000)


def test_handles_duplicate_rows_and_null_ids(spark):
    text = Writer(4).text(50)
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text)]
    result_df = remove_repeated_bytes(make_documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    expected = [(None, 0), (1, 0), (1, 0), (2, len(text)), (2, len(text))]
    assert result_df.orderBy("doc_id").collect() == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents(spark, [])).collect() == []


def test_query_counts_and_hashes_match_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    texts = (
        queries.read_table(spark, input_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert {
        row[0]: row[1:] for row in queries.repeated_bytes(spark, input_dir).collect()
    } == {
        doc_id: (
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, n_removed, spans, deduped_bytes) in brute_force(
            texts, 100
        ).items()
    }
