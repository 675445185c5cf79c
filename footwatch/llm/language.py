"""Language identification with a string kernel.

Text similarity is the cosine-normalised blended-spectrum presence kernel, which counts the distinct
character n-grams, of all lengths up to ``max_order``, that two texts share. A one-vs-rest ridge
regression is fitted for each language in the span of a few landmark texts (the Nystrom method), so
the size of the linear system depends only on the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from footwatch.llm.arrays import GOLDEN
from footwatch.llm.batches import (
    Batches,
    map_batches,
    map_groups,
    build_record_batch,
    apply_text_udf,
    chunk_text_batches,
)
from footwatch.llm.sampling import balanced_sample, attach_texts
from footwatch.llm.tokens import CodePoints, folded_letter, decode_texts

UNDETERMINED = "und"

_TEXT_BATCH_SIZE = 128
_PREDICTION_TYPE = pa.struct([("lang", pa.string()), ("score", pa.float64())])
_EQUATION_SCHEMA = pa.schema(
    [("landmark", pa.int64()), ("terms", pa.list_(pa.float64()))]
)


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes n-grams of lower-case letters and word separators into ``2**bits`` feature buckets."""

    max_order: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield boolean feature matrices, one row per text. A text without letters is all false."""
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            yield self._presence(
                CodePoints(decode_texts(texts[start : start + _TEXT_BATCH_SIZE]))
            )

    def _presence(self, code_points: CodePoints) -> np.ndarray:
        starts = code_points.offsets[:-1]
        lengths = np.diff(code_points.offsets)
        letters = code_points.translate(folded_letter, np.uint32)
        row_offsets = np.repeat(np.arange(len(lengths)) << self.bits, lengths)
        features = np.zeros((len(lengths), 1 << self.bits), bool)
        ngram_hashes = np.zeros(len(letters), np.uint32)
        for order in range(1, self.max_order + 1):
            # Extend the preceding (n-1)-gram's hash, resetting it first if it ends in a separator.
            ngram_hashes[letters == 0] = 0
            ngram_hashes = np.roll(ngram_hashes, 1)
            ngram_hashes ^= ngram_hashes >> np.uint32(15)
            ngram_hashes += letters
            ngram_hashes *= np.uint32(pow(GOLDEN, order, 1 << 32))
            features.ravel()[
                row_offsets + (ngram_hashes >> np.uint32(32 - self.bits))
            ] = True
        features[
            ~np.logical_or.reduceat(code_points.translate(str.isalpha, bool), starts)
        ] = False
        return features


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted language classifier.

    ``weights`` is the precomputed product of the landmark features and their coefficients, so a
    batch is scored against all landmarks with a single matrix multiplication.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    spectrum: NgramFeaturizer

    def predict(self, text: Column | str) -> Column:
        """Return a struct column with the predicted ``lang`` of the full text and its ``score``.

        The score is that language's fraction of the sum of positive regression outputs, from 0 to
        1. Ties are broken by the code point order of the language labels. The result is ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        return apply_text_udf(text, self._predict, _PREDICTION_TYPE)

    def _predict(self, texts: pa.Array) -> pa.Array:
        batch_results = [
            (_normalize_rows(features) @ self.weights, features.any(axis=1))
            for features in self.spectrum.presence(texts)
        ]
        outputs, has_letters = map(np.concatenate, zip(*batch_results))
        labels = np.array([*self.languages, UNDETERMINED], object)
        best_indices = np.column_stack(
            [outputs, np.where(has_letters, -np.inf, np.inf)]
        ).argmax(axis=1)
        positive_outputs = np.maximum(outputs, 0)
        scores = positive_outputs.max(axis=1, initial=0) / np.maximum(
            positive_outputs.sum(axis=1), 1e-12
        )
        columns = [
            pa.array(labels[best_indices], pa.string()),
            pa.array(scores.round(6)),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def fit_language_classifier(
    docs: DataFrame,
    max_training_rows: int = 12_000,
    landmarks: int = 384,
    ridge: float = 0.01,
    featurizer: NgramFeaturizer = NgramFeaturizer(),
) -> LanguageClassifier:
    """Fit on the full ``text`` and non-null ``lang`` of at most ``max_training_rows`` rows.

    The training sample is balanced across languages and selected by a hash of ``doc_id``; its first
    rows serve as landmarks. Duplicate rows count once. The normal equations are aggregated on the
    executors, and only they and the landmarks' feature bits are collected to the driver.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = attach_texts(balanced_sample(labels, max_training_rows), docs)
    sample = sample.filter(col("text").rlike(r"\p{L}"))
    languages = tuple(
        sorted(row.label for row in sample.select("label").distinct().collect())
    )
    if not languages:
        return LanguageClassifier((), np.zeros((1 << featurizer.bits, 0)), featurizer)

    packed_landmarks = _collect_landmark_features(sample, landmarks, featurizer)
    equations = _build_normal_equations(sample, languages, packed_landmarks, featurizer)
    gram, targets = np.hsplit(equations, [len(packed_landmarks)])
    basis = np.unpackbits(packed_landmarks, axis=1).astype(np.float32)
    # Add diagonal jitter so the system stays non-singular when landmarks are duplicates.
    penalty = ridge * (
        _compute_kernel(basis, basis, _row_norms(basis)) + 1e-3 * np.eye(len(basis))
    )
    coefficients = np.linalg.solve(gram + penalty, targets) / _row_norms(basis)[:, None]
    weights = np.vstack(
        [chunk.T @ coefficients for chunk in np.array_split(basis, 16, axis=1)]
    )
    return LanguageClassifier(languages, weights, featurizer)


def filter_by_language_score(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.4
) -> DataFrame:
    """Keep rows classified as a known language with at least ``min_score``, preserving all columns."""
    prediction = classifier.predict("text")
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _row_norms(features: np.ndarray) -> np.ndarray:
    return np.sqrt([max(np.count_nonzero(row), 1) for row in features])


def _normalize_rows(features: np.ndarray) -> np.ndarray:
    return features * (1 / _row_norms(features))[:, None]


def _compute_kernel(
    features: np.ndarray, basis: np.ndarray, basis_norms: np.ndarray
) -> np.ndarray:
    """Compute kernel values against the landmarks. Shared-feature counts are exact in float32."""
    shared_counts = features.astype(np.float32, copy=False) @ basis.T
    return shared_counts / np.outer(_row_norms(features), basis_norms)


def _collect_landmark_features(
    sample: DataFrame, landmarks: int, featurizer: NgramFeaturizer
) -> np.ndarray:
    def pack_features(texts: pa.Array) -> pa.Array:
        rows = (row for features in featurizer.presence(texts) for row in features)
        return pa.array([np.packbits(row).tobytes() for row in rows], pa.binary())

    # Find the cutoff from the priority column alone; sorting full rows would also collect the texts.
    max_priority = (
        sample.select("priority").orderBy("priority").take(landmarks)[-1].priority
    )
    landmark_docs = sample.filter(col("priority") <= max_priority)
    packed_rows = landmark_docs.select(
        apply_text_udf("text", pack_features, pa.binary())
    ).collect()
    return np.stack([np.frombuffer(bits, np.uint8) for (bits,) in sorted(packed_rows)])


def _build_normal_equations(
    sample: DataFrame,
    languages: tuple[str, ...],
    packed_landmarks: np.ndarray,
    featurizer: NgramFeaturizer,
) -> np.ndarray:
    """Compute ``K.T @ [K Y]`` for the sample's kernel matrix K and one-vs-rest targets Y."""
    shape = (len(packed_landmarks), len(packed_landmarks) + len(languages))

    def compute_partial_sums(batches: Batches) -> Batches:
        basis = np.unpackbits(packed_landmarks, axis=1).astype(np.float32)
        norms, sums = _row_norms(basis), np.zeros(shape)
        for chunk in chunk_text_batches(batches):
            kernel = np.vstack(
                [
                    _compute_kernel(features, basis, norms)
                    for features in featurizer.presence(chunk["text"])
                ]
            )
            targets = np.array(chunk["label"].to_pylist())[:, None] == np.array(
                languages
            )
            sums += kernel.T @ np.hstack([kernel, targets])
        yield build_record_batch(_EQUATION_SCHEMA, np.arange(len(sums)), list(sums))

    def merge_partial_sums(
        batch: pa.RecordBatch, starts: np.ndarray
    ) -> Iterator[tuple]:
        terms = batch["terms"].flatten().to_numpy().reshape(len(batch), -1)
        yield batch["landmark"].take(starts), list(np.add.reduceat(terms, starts))

    partial_sums = map_batches(
        sample.select("label", "text"), compute_partial_sums, _EQUATION_SCHEMA
    )
    rows = sorted(
        map_groups(
            partial_sums, ["landmark"], merge_partial_sums, _EQUATION_SCHEMA
        ).collect()
    )
    return np.array([row.terms for row in rows])
