"""Tests for source mixing, against hand-computed targets and a reference allocation."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from footwatch.llm import queries
from footwatch.llm.mixing import compute_document_sizes, mix_sources, plan_mix
from footwatch.session import overridden_settings
from tests.llm.corpora import make_documents, with_clashing_columns, tokenize


def compute_reference_allocation(sizes: dict, budget: float, max_rate: float) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped: dict = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_rate * sizes[s] for s in shares if shares[s] > max_rate * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def make_corpus(spark, rows):
    return with_clashing_columns(make_documents(spark, rows, "source string"))


@pytest.mark.parametrize("budget", [0.5, 1.5, 3])
def test_targets_match_reference_allocation(spark, budget):
    sources = [None, "", "B", "a", "src10", "src2", "\uffff", "😀"]
    sizes = dict(
        zip(sources, random.Random(budget).sample([0, 1, 5, 20, 40, 90, 300, 9000], 8))
    )
    docs = make_corpus(
        spark, [(1, "w " * size, source) for source, size in sizes.items()]
    )
    with overridden_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = plan_mix(compute_document_sizes(docs), (3, 1, 2), budget, max_rate=2)
    targets = dict(plan.select("source", "target").collect())
    assert targets == pytest.approx(compute_reference_allocation(sizes, budget, 2))


def test_copy_counts_follow_integer_and_fractional_parts_of_sampling_rate(spark):
    rows = [(doc_id, "a b", "xyz"[doc_id % 3]) for doc_id in range(600)]
    docs = make_corpus(spark, rows)
    mixed_df = mix_sources(
        docs, plan_mix(compute_document_sizes(docs), {"x": 5, "y": 1})
    )
    assert mixed_df.columns == [*docs.columns, "copy"]
    copy_counts = Counter(mixed_df.select("source", "copy").collect())
    expected = {("x", 1): 200, ("x", 2): 200, ("x", 3): 100, ("y", 1): 100}
    assert copy_counts == pytest.approx(expected, abs=4)


def test_handles_null_empty_long_and_duplicate_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t", "a"),
        (None, "x\xa0y\x0bz", None),
        (4, "w " * 300_000, "b"),
    ]
    docs = make_corpus(spark, [*rows, rows[2]])
    sizes_df = compute_document_sizes(docs)
    assert sorted(row["size"] for row in sizes_df.collect()) == [0, 0, 2, 2, 300_000]
    mixed_df = mix_sources(docs, plan_mix(sizes_df, [1], budget=2, max_rate=2))
    assert Counter(row.doc_id for row in mixed_df.collect()) == {None: 4, 4: 2}


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    docs = make_corpus(spark, [])
    assert (
        mix_sources(docs, plan_mix(compute_document_sizes(docs), [1])).collect() == []
    )
    with pytest.raises(ValueError):
        plan_mix(docs, [1, -1])


def test_query_approximates_targets_and_is_deterministic(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    rows, rerun_rows = (
        sorted(queries.source_mix(spark, input_dir).collect()) for _ in range(2)
    )
    sizes, sampled_sizes = Counter(), Counter()
    for doc, row in zip(
        sorted(queries.read_table(spark, input_dir, "documents").collect()), rows
    ):
        assert row["size"] == len(tokenize(doc.text)) and row.taken <= 2 * row["size"]
        sizes[doc.source] += row["size"]
        sampled_sizes[doc.source] += row.taken
    assert rows == rerun_rows
    assert sampled_sizes == pytest.approx(
        compute_reference_allocation(sizes, 1.5, 2), rel=0.05
    )
