"""Detect PII spans and redact them from full texts without a shuffle."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from footwatch.llm.batches import apply_text_udf
from footwatch.llm.pii.boosting import (
    BoostedTrees,
    fit_platt_scaling,
    sigmoid,
    find_precision_threshold,
)
from footwatch.llm.pii.candidates import (
    PREFILTER_PATTERN,
    extract_features,
    generate_candidates,
)
from footwatch.llm.pii.planting import Example, generate_synthetic_examples
from footwatch.llm.pii.rules import KINDS, Span, find_base_spans
from footwatch.llm.tokens import decode_texts

_CANDIDATE_BATCH_SIZE = 4096
_FINDING_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("base", pa.bool_()),
        ("probability", pa.float64()),
    ]
)

Finding = tuple[str, int, int, bool, float]


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree PII classifier with Platt scaling coefficients and per-kind thresholds."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: Mapping[str, float]

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans in the full text, ordered by kind and start. Null text has no spans.

        Each span has a ``kind``, ``start`` and ``end`` (code points, end exclusive), a ``base``
        flag for rule matches, and a ``probability``, which is 1 for rule matches. Candidates that
        meet their threshold are added greedily by descending probability, with ties going to the
        leftmost and then the longest. A candidate is skipped if it overlaps an accepted candidate,
        duplicates a base span, or starts or ends inside one.
        """
        return_type = pa.list_(_FINDING_TYPE)
        return apply_text_udf(
            text, lambda texts: pa.array(self._find(texts), return_type), return_type
        )

    def redacted(self, text: Column | str) -> Column:
        """Replace each PII span with a tag such as ``[EMAIL]``. Overlapping spans share one tag.

        Null text and text with no spans are returned unchanged.
        """
        return coalesce(apply_text_udf(text, self._redact, pa.string()), text)

    def _redact(self, texts: pa.Array) -> pa.Array:
        redacted_texts = [
            (
                _replace(decode_texts(texts[row : row + 1])[0], findings)
                if findings
                else None
            )
            for row, findings in enumerate(self._find(texts))
        ]
        return pa.array(redacted_texts, pa.string())

    def _find(self, texts: pa.Array) -> list[list[Finding]]:
        matched_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts.cast(pa.binary()), PREFILTER_PATTERN)
        )
        matched_texts = dict(
            zip(matched_rows.to_pylist(), decode_texts(texts.take(matched_rows)))
        )
        predictions: dict[int, dict[Span, float]] = {row: {} for row in matched_texts}
        for row, span, probability in self._scored(matched_texts):
            if probability >= self.thresholds[span.kind]:
                predictions[row][span] = probability
        return [
            (
                _select_findings(find_base_spans(matched_texts[row]), predictions[row])
                if row in matched_texts
                else []
            )
            for row in range(len(texts))
        ]

    def _scored(self, texts: Mapping[int, str]) -> Iterator[tuple[int, Span, float]]:
        candidates = (
            (row, span)
            for row, text in texts.items()
            for span in generate_candidates(text)
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            scores = self.trees.log_odds(
                np.array([extract_features(texts[r], span) for r, span in batch])
            )
            yield from zip(
                *zip(*batch), sigmoid(np.polyval(self.calibration, scores)).tolist()
            )


def fit_detector(
    examples: Sequence[Example], target_precision: float = 0.97
) -> PiiDetector:
    """Train a detector on texts in which every PII span is labelled.

    The trees are fitted on candidates from 75% of the texts. The held-out 25% is used to calibrate
    the scores and to select the lowest threshold for each kind that meets ``target_precision``.
    """
    candidates = [
        (
            extract_features(text, span),
            span in labelled_spans,
            span.kind,
            index % 4 == 3,
        )
        for index, (text, labelled_spans) in enumerate(examples)
        for span in generate_candidates(text)
    ]
    if len({is_held_out for *_, is_held_out in candidates}) < 2:
        raise ValueError("too few examples have a candidate to learn from")
    features, labels, kinds, is_held_out = map(np.array, zip(*candidates))
    trees = BoostedTrees.fit(features[~is_held_out], labels[~is_held_out])

    scores, labels, kinds = (
        trees.log_odds(features[is_held_out]),
        labels[is_held_out],
        kinds[is_held_out],
    )
    calibration = fit_platt_scaling(scores, labels)
    probabilities = sigmoid(np.polyval(calibration, scores))
    thresholds = {
        kind: find_precision_threshold(
            target_precision, probabilities[kinds == kind], labels[kinds == kind]
        )
        for kind in KINDS
    }
    return PiiDetector(trees, calibration, thresholds)


def fit_on_corpus(docs: DataFrame) -> PiiDetector:
    """Train a detector on an unlabelled corpus by injecting synthetic PII into a bounded sample.

    Only ``doc_id`` and ``text`` are read. Null and duplicate rows have no effect. If no rows are
    usable, the synthetic values are used without surrounding sentences.
    """
    return fit_detector(generate_synthetic_examples(docs))


def _select_findings(
    base_spans: list[Span], predictions: Mapping[Span, float]
) -> list[Finding]:
    base_interior = {
        offset for span in base_spans for offset in range(span.start + 1, span.end)
    }
    base_ranges = {span[1:] for span in base_spans}
    findings = [(*span, True, 1.0) for span in base_spans]
    accepted: list[tuple[int, int]] = []
    for span in sorted(
        predictions,
        key=lambda span: (-predictions[span], span.start, -span.end, span.kind),
    ):
        _, start, end = span
        index = bisect(accepted, (start, end))
        neighbours = accepted[max(index - 1, 0) : index + 1]
        overlaps = any(
            start < other_end and other_start < end
            for other_start, other_end in neighbours
        )
        if not (
            overlaps
            or (start, end) in base_ranges
            or start in base_interior
            or end in base_interior
        ):
            accepted.insert(index, (start, end))
            findings.append((*span, False, predictions[span]))
    return sorted(
        findings, key=lambda finding: (KINDS.index(finding[0]), *finding[1:3])
    )


def _replace(text: str, findings: list[Finding]) -> str:
    parts, position = [], 0
    for kind, start, end, *_ in sorted(
        findings, key=lambda finding: (finding[1], -finding[2])
    ):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]
