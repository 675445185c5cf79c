"""Tests for PII detection and redaction. Every address, number and token here is synthetic."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footwatch.llm import queries
from footwatch.llm.pii.boosting import (
    BoostedTrees,
    fit_platt_scaling,
    sigmoid,
    find_precision_threshold,
)
from footwatch.llm.pii.detector import fit_detector, fit_on_corpus
from footwatch.llm.pii.planting import SyntheticPiiGenerator
from footwatch.llm.pii.rules import BASE_KINDS, find_base_spans
from tests.llm.corpora import Writer, make_documents, with_clashing_columns


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        weighted = (
            digit * (1 + index % 2)
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(number // 10 + number % 10 for number in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    writer = Writer(1)
    docs = make_documents(
        spark, enumerate([None, "", *(writer.prose(20) for _ in range(50))])
    )
    return fit_on_corpus(with_clashing_columns(docs))


def redact(spark, detector, texts):
    docs = with_clashing_columns(make_documents(spark, enumerate(texts)))
    return [
        text
        for _, text in sorted(
            docs.select("doc_id", detector.redacted("text")).collect()
        )
    ]


FUZZ_FRAGMENTS = [*"a@._- +(1", "0255", "256", "1.2", "b.c", "4111" + "1" * 12]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from([*FUZZ_FRAGMENTS, "😀"]), max_size=30).map("".join))
def test_base_rules_match_reference_regexes(text):
    assert find_base_spans(text) == find_reference_spans(text)


def test_trees_learn_feature_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (4000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 4) ^ (features[:, 1] > 2), 0.9, 0.1)
    labels = rng.random(4000) < true_probs
    scores = BoostedTrees.fit(
        features[:3000], labels[:3000], trees=6, depth=2
    ).log_odds(features[3000:])
    calibrated = sigmoid(np.polyval(fit_platt_scaling(scores, labels[3000:]), scores))
    assert np.abs(calibrated - true_probs[3000:]).mean() < 0.04
    assert find_precision_threshold(0.8, calibrated, labels[3000:]) == 0.5
    assert find_precision_threshold(0.99, calibrated, labels[3000:]) > 0.85


def test_model_redacts_pii_missed_by_base_rules(spark, detector):
    cases = {
        "write to jo [at] example [dot] org today": "write to [EMAIL] today",
        "😀 josé.ruiz@example.com": "😀 [EMAIL]",
        "call (212) 555-0187, please": "call [PHONE], please",
        "4111111111111111 5500005555555559": "[CARD] [CARD]",
        "+1 (843) 555-0172 198.51.100.218": "[PHONE] [IP]",
        "her SSN is 123-45-6789.": "her SSN is [SSN].",
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
        f'token = "{"0b96a8c8d7" * 4}"': 'token = "[SECRET]"',
    }
    assert redact(spark, detector, cases) == list(cases.values())


def test_non_pii_numbers_and_edge_case_texts_are_unchanged(spark, detector):
    texts = [
        None,
        "",
        "on 2024-07-01 we sold 1 250 000 units",
        "order 4111111111111112",
        "x",
        "x",
    ]
    texts += [
        f"commit {'0b96a8c8d7' * 4}",
        "pi is 3.14159265",
        "9" * 300_000,
        "a" * 300_000 + "@",
    ]
    assert redact(spark, detector, texts) == texts


def test_detects_span_at_end_of_very_long_text(spark, detector):
    long_text = Writer(2).text(200_000)
    assert redact(spark, detector, [f"{long_text} 1.2.3.4@example.com"]) == [
        f"{long_text} [EMAIL]"
    ]


def test_held_out_precision_and_recall(spark, detector):
    writer = Writer(3)
    pii_generator = SyntheticPiiGenerator(seed=99)
    examples = [pii_generator.plant(writer.text(10)) for _ in range(800)]
    docs = make_documents(spark, enumerate(text for text, _ in examples))
    rows = docs.select("doc_id", detector.spans("text")).collect()
    predicted = {(doc_id, *span[:3]) for doc_id, spans in rows for span in spans}
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_fit_accepts_empty_corpus_but_rejects_empty_examples(spark):
    empty_df = make_documents(spark, [])
    assert empty_df.select(fit_on_corpus(empty_df).spans("text")).collect() == []
    with pytest.raises(ValueError, match="too few"):
        fit_detector([])


def test_query_hashes_and_retains_base_spans(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    texts = dict(
        queries.read_table(spark, input_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.personal_data(spark, input_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans == "" or re.search("[0-9@]", texts[row.doc_id])
