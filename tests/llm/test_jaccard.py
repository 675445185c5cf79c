"""Tests for Jaccard near-duplicate detection, checked against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest

from footwatch.llm import queries, shingles
from footwatch.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_join
from footwatch.llm.rtree import RTree
from tests.llm.corpora import (
    TextRows,
    Writer,
    make_documents,
    with_clashing_columns,
    tokenize,
)


def build_shingle_sets(texts: TextRows, width: int) -> dict[int, set]:
    shingle_sets = {}
    for doc_id, text in texts:
        words = [word.encode().lower() for word in tokenize(text)]
        offsets = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[offset : offset + width]) for offset in offsets
        }
    return shingle_sets


def find_similar_pairs(
    shingle_sets: dict[int, set], percent: int
) -> Iterator[tuple[int, int]]:
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            yield left_id, right_id


def brute_force(
    texts: TextRows, width: int, percent: int
) -> dict[int, tuple[int, int]]:
    shingle_sets = build_shingle_sets(texts, width)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in find_similar_pairs(shingle_sets, percent):
        merged = components[left_id] | components[right_id]
        components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    }


def assert_matches_brute_force(
    spark, texts: TextRows, width: int, percent: int, **options
) -> None:
    docs = with_clashing_columns(make_documents(spark, texts))
    rows = jaccard_components(docs, width, percent / 100, **options).collect()
    assert len(rows) == len(texts)
    assert {row[0]: row[1:] for row in rows} == brute_force(texts, width, percent)


@pytest.mark.parametrize("count", [1, 2, 8, 9, 600])
def test_rtree_self_join_returns_each_close_pair_once(count):
    points = np.random.default_rng(count).integers(0, 12, (count, 4))

    def filter_close_pairs(boxes, left, right):
        gaps = np.maximum(
            boxes.low[left] - boxes.high[right], boxes.low[right] - boxes.high[left]
        )
        return left[gaps.max(axis=1) <= 2], right[gaps.max(axis=1) <= 2]

    actual = [
        sorted(pair)
        for pairs in RTree(points).self_join(filter_close_pairs)
        for pair in zip(*pairs)
    ]
    is_close = np.abs(points[:, None] - points).max(axis=2) <= 2
    assert sorted(actual) == np.argwhere(np.triu(is_close, 1)).tolist()


@pytest.mark.parametrize("words_at_once", [1, 1000])
def test_bitset_overlaps_match_set_intersections(monkeypatch, words_at_once):
    monkeypatch.setattr(shingles, "_WORDS_AT_ONCE", words_at_once)
    writer = Writer(5)
    texts = [writer.text(size) for size in (0, 1, 64, 65, 700, 700, 3000) * 2] + [
        "x",
        "y",
        None,
    ]
    groups = np.arange(len(texts)) // 7
    left, right = np.nonzero(np.triu(groups[:, None] == groups, 1))
    bitsets = shingles.ShingleBitsets(shingles.ShingleSets(pa.array(texts), 1), groups)
    token_sets = [set(tokenize(text)) for text in texts]
    expected = [len(token_sets[i] & token_sets[j]) for i, j in zip(left, right)]
    assert bitsets.overlaps(left, right).tolist() == expected


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_threshold_and_edge_case_texts_match_brute_force(spark, width, percent):
    writer = Writer(width)
    long_text = writer.text(110_000)
    texts = [
        None,
        None,
        "",
        " \t",
        "one",
        "ONE",
        "a b",
        "A\nb",
        "a b c",
        "É x y",
        "é x y",
    ]
    texts += [long_text, writer.edited(long_text, 300), "a " * 9, "a " * 500]
    for size in (4, 12, 30, 60, 60, 150, 400):
        variants = [writer.text(size)]
        for _ in range(20):
            variants.append(
                writer.edited(writer.random.choice(variants), 1 + size // 50)
            )
        texts += variants
    assert_matches_brute_force(spark, writer.numbered(texts), width, percent)


def test_splitting_block_into_slices_preserves_matches(spark):
    writer = Writer(7, vocabulary=6)
    templates = [Writer(seed).text(60) for seed in (8, 9)]
    texts = [
        writer.edited(templates[i % 2], writer.random.randint(2, 4)) for i in range(500)
    ]
    assert_matches_brute_force(spark, writer.numbered(texts), 3, 90, slice_load=25_000)


def test_handles_many_texts_with_shared_passage_below_threshold(spark):
    writer = Writer(10)
    words = writer.words(102)
    texts = [" ".join(words[:-2] + writer.words(10)) for _ in range(200)]
    texts += [" ".join(words), " ".join(words + writer.words(11)), texts[0] + " end"]
    assert_matches_brute_force(spark, writer.numbered(texts), 3, 90, slice_load=25_000)


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = [f"w{number}" for number in range(12)]
    texts = [
        (3, words[:10]),
        (2, words[:9]),
        (1, words[1:10]),
        (4, words[:8]),
        (5, words[2:]),
    ]
    docs = make_documents(
        spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in texts]
    )
    result_df = jaccard_components(docs, 1, 0.9).select("doc_id", "component_id")
    assert dict(result_df.collect()) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_keeps_all_rows_and_columns_of_one_id_per_component(spark):
    text = Writer(1).text(80)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, None),
        (4, None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        1,
        1,
        3,
        4,
    ]


def test_counts_matches_once_across_tiles_duplicates_and_edge_cases(spark):
    writer = Writer(11)
    texts = [None, "", "a b", "A B", writer.text(110_000), writer.text(40)]
    texts += [writer.edited(texts[4], 50), f"{texts[5]} more"]
    template = writer.text(90)
    texts += [writer.edited(template, writer.random.randint(0, 3)) for _ in range(120)]
    texts = writer.numbered(texts)
    duplicate_row = (1, texts[-1][1])
    # Model the duplicate row as the same text under another ID, which has the same matches.
    match_counts = Counter(
        chain(
            *find_similar_pairs(
                build_shingle_sets([*texts, duplicate_row, (2, duplicate_row[1])], 3),
                90,
            )
        )
    )
    components = brute_force([*texts, duplicate_row], 3, 90)

    rows = [*texts, duplicate_row, duplicate_row]
    docs = with_clashing_columns(make_documents(spark, [*rows, (None, "a b")]))
    actual = jaccard_join(docs, 3, 0.9, slice_load=25_000).collect()
    expected = [
        (doc_id, *components[doc_id], match_counts[doc_id]) for doc_id, _ in rows
    ]
    assert Counter(map(tuple, actual)) == Counter([*expected, (None, 1, None, 0)])


@pytest.mark.parametrize("operator", [jaccard_components, jaccard_join])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    texts = (
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.near_duplicate_groups(spark, folder).collect()
    assert {row[0]: row[1:] for row in rows} == brute_force(texts, 3, 90)
