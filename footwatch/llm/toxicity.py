"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

A document is a bag of sentences and is toxic if any of them is. A logistic model scores each
sentence, noisy-or combines the scores (1 - prod(1 - p)), and training maximises the likelihood of
the document labels. The sentence scores then locate the toxic content.

A sentence with no vocabulary terms scores exactly 0, so length alone never makes a text toxic.
A small leak term accounts for toxic labels that no sentence explains.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from footwatch.llm.arrays import GOLDEN, lookup_hashes, run_start_mask, mix_hash64
from footwatch.llm.batches import (
    map_texts,
    build_list_array,
    columns_to_numpy,
    apply_text_udf,
    flatten_list_array,
)
from footwatch.llm.sampling import balanced_sample, attach_texts
from footwatch.llm.tokens import (
    CodePoints,
    Tokens,
    folded_letter_or_digit,
    decode_texts,
)

SENTENCE_TERMINATORS = ".!?\n。！？"
# Word prefixes of these lengths are also features, so the model generalises across inflections.
STEM_LENGTHS = (4, 5, 6, 7)
# Fixed intercept of the sentence model, in log-odds.
BIAS = -4.0

_SENTENCE_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
)
_PREDICTION_TYPE = pa.struct(
    [("score", pa.float64()), ("sentences", pa.list_(_SENTENCE_TYPE))]
)
_TERM_COUNT_SCHEMA = pa.schema(
    [("term", pa.int64()), ("toxic", pa.int64()), ("docs", pa.int64())]
)
_TERM_HIT_TYPE = pa.struct([("sentence", pa.int32()), ("term", pa.int32())])
_BAG_SCHEMA = pa.schema(
    [
        ("priority", pa.float64()),
        ("label", pa.int32()),
        ("weight", pa.float64()),
        ("hits", pa.list_(_TERM_HIT_TYPE)),
    ]
)


class _Sentences:
    """The sentences of a batch of texts, and the terms (words and stems) in each."""

    def __init__(self, texts: pa.Array) -> None:
        characters = CodePoints(decode_texts(texts))
        letters = characters.translate(folded_letter_or_digit, np.uint32)
        words = Tokens.of_runs(letters, letters > 0, characters.offsets)
        terminators = np.flatnonzero(
            characters.translate(SENTENCE_TERMINATORS.__contains__, bool)
        )
        is_sentence_start = run_start_mask(np.searchsorted(terminators, words.starts))
        word_sentence_ids = np.cumsum(is_sentence_start) - 1

        self.owners = (
            np.searchsorted(
                characters.offsets, words.starts[is_sentence_start], "right"
            )
            - 1
        )
        self.starts = words.starts[is_sentence_start] - characters.offsets[self.owners]
        self.ends = (
            words.ends[np.roll(is_sentence_start, -1)] - characters.offsets[self.owners]
        )

        terms = [words.hashes]
        sentence_ids = [word_sentence_ids]
        stems = np.zeros(len(words.starts), np.uint64)
        for length in range(1, max(STEM_LENGTHS) + 1):
            stems = stems * np.uint64(GOLDEN) + letters.take(
                words.starts + length - 1, mode="clip"
            )
            if length in STEM_LENGTHS:
                eligible_words = np.flatnonzero(words.ends - words.starts >= length)
                terms.append(mix_hash64(stems[eligible_words]))
                sentence_ids.append(word_sentence_ids[eligible_words])
        self.terms = np.concatenate(terms).view(np.int64)
        self.term_sentences = np.concatenate(sentence_ids)

    def hits(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (sentence, index in the sorted vocabulary) pairs, ordered by sentence."""
        rows, term_ids = lookup_hashes(self.terms, vocabulary)
        pairs = np.unique(self.term_sentences[rows] << 32 | term_ids)
        return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's log-odds are ``BIAS`` plus the ``weights`` of the ``vocabulary`` terms in it."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def judge(self, text: Column | str, min_sentence_score: float = 0.3) -> Column:
        """Return a struct of the text's toxicity ``score`` (0 to 1) and its flagged ``sentences``.

        Sentences scoring at least ``min_sentence_score`` are flagged, each with ``start``, ``end``
        (code points, end exclusive) and ``score``. A text that is null or has no words scores 0.
        Identical texts get identical scores.
        """
        return apply_text_udf(
            text, lambda texts: self._judge(texts, min_sentence_score), _PREDICTION_TYPE
        )

    def _judge(self, texts: pa.Array, min_sentence_score: float) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_ids, term_ids = sentences.hits(self.vocabulary)
        hazards = _hazards(
            np.bincount(sentence_ids, self.weights[term_ids], len(sentences.owners))
        )
        scores = -np.expm1(-hazards)
        is_flagged = scores >= min_sentence_score
        flagged = pa.StructArray.from_arrays(
            [
                sentences.starts[is_flagged],
                sentences.ends[is_flagged],
                scores[is_flagged],
            ],
            fields=list(_SENTENCE_TYPE),
        )
        text_scores = 1 - np.exp(-np.bincount(sentences.owners, hazards, len(texts)))
        columns = [
            pa.array(text_scores),
            build_list_array(flagged, sentences.owners[is_flagged], len(texts)),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_terms: int = 2_000,
    sparsity: float = 1.5,
    leak: float = 0.02,
) -> ToxicityModel:
    """Train on the full text of at most ``max_training_rows`` documents with a ``toxic`` label.

    The sample is class-balanced, selected by a hash of ``doc_id`` and reweighted to the true class
    proportions. Spark counts its terms and keeps the ``max_terms`` most associated with the toxic
    class; only their occurrences are collected to the driver for gradient descent. ``sparsity``
    scales the log(1 + weight) penalty, and ``leak`` is the assumed fraction of documents labelled
    toxic with no evidence in the text.

    Null labels and labels without a matching document are ignored. A document with several labels
    is toxic if any of them is. Without toxic examples every score is 0.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("label")
    )
    sample = attach_texts(balanced_sample(doc_labels, max_training_rows), docs)
    vocabulary = _select_vocabulary(sample, max_terms)

    def build_bags(batch: pa.RecordBatch) -> tuple:
        sentences = _Sentences(batch["text"])
        sentence_ids, term_ids = sentences.hits(vocabulary)
        text_indices = sentences.owners[sentence_ids]
        local_sentence_ids = sentence_ids - np.searchsorted(
            sentences.owners, text_indices
        )
        hits = pa.StructArray.from_arrays(
            [local_sentence_ids.astype(np.int32), term_ids.astype(np.int32)],
            fields=list(_TERM_HIT_TYPE),
        )
        return (
            batch["priority"],
            batch["label"],
            batch["weight"],
            build_list_array(hits, text_indices, len(batch)),
        )

    bags = map_texts(sample, build_bags, _BAG_SCHEMA).toArrow().sort_by("priority")
    weights = _fit_term_weights(bags, len(vocabulary), sparsity, leak)
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0])


def _hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Convert per-sentence weight sums to -log(1 - score), which is additive under noisy-or."""
    return np.logaddexp(0, BIAS + weight_sums) - np.logaddexp(0, BIAS)


def _select_vocabulary(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most overrepresented in toxic documents, ranked by log-likelihood ratio.

    Long documents contain more terms, so the base rate is computed over terms, not documents.
    """

    def count_terms(batch: pa.RecordBatch) -> tuple:
        sentences = _Sentences(batch["text"])
        terms, term_ids = np.unique(sentences.terms, return_inverse=True)
        pairs = np.sort(term_ids << 32 | sentences.owners[sentences.term_sentences])
        pairs = pairs[run_start_mask(pairs)]
        is_toxic = columns_to_numpy(batch, "label")[0][pairs & 0xFFFFFFFF] > 0
        counts = (
            np.bincount(subset >> 32, minlength=len(terms))
            for subset in (pairs[is_toxic], pairs)
        )
        return terms, *counts

    sums = F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")
    term_counts = map_texts(
        sample.select("label", "text"), count_terms, _TERM_COUNT_SCHEMA
    )
    total_toxic, total_docs = term_counts.agg(*sums).first()
    base_rate = ((total_toxic or 0) + 1) / ((total_docs or 0) + 2)
    toxic_count = col("toxic")
    doc_count = col("docs")

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (doc_count * expected_rate))
        ).otherwise(0.0)

    llr = llr_term(toxic_count, base_rate) + llr_term(
        doc_count - toxic_count, 1 - base_rate
    )
    candidates = (
        term_counts.groupBy("term")
        .agg(*sums)
        .filter(toxic_count > doc_count * base_rate)
    )
    top_terms = candidates.orderBy(llr.desc(), "term").limit(max_terms).collect()
    return np.sort(np.array([row.term for row in top_terms], np.int64))


def _fit_term_weights(
    bags: pa.Table, n_terms: int, sparsity: float, leak: float, steps: int = 300
) -> np.ndarray:
    """Fit non-negative term weights to the bags' labels under noisy-or.

    Small gradients produce small updates, so terms that explain many documents gain weight first,
    which limits overfitting to incidental words in individual documents.
    """
    labels = bags["label"].to_numpy()
    bag_weights = bags["weight"].to_numpy()
    hit_bag_ids, hits = flatten_list_array(bags["hits"].combine_chunks())
    local_sentence_ids, term_ids = columns_to_numpy(hits, "sentence", "term")
    is_sentence_start = run_start_mask(hit_bag_ids, local_sentence_ids)
    sentence_ids = np.cumsum(is_sentence_start) - 1
    bag_ids = hit_bag_ids[is_sentence_start]

    weights = np.zeros(n_terms)
    mean_square = np.zeros(n_terms)
    for _ in range(steps):
        weight_sums = np.bincount(sentence_ids, weights[term_ids], len(bag_ids))
        bag_hazards = leak + np.bincount(bag_ids, _hazards(weight_sums), len(bags))
        bag_gradient = bag_weights * np.where(
            labels, -1 / np.expm1(bag_hazards.clip(max=50)), 1.0
        )
        sentence_gradient = bag_gradient[bag_ids] / (1 + np.exp(-BIAS - weight_sums))
        gradient = np.bincount(
            term_ids, sentence_gradient[sentence_ids], n_terms
        ) + sparsity / (1 + weights)
        mean_square = 0.95 * mean_square + 0.05 * gradient**2
        weights = np.maximum(weights - 0.3 * gradient / np.sqrt(25 + mean_square), 0)
    return weights
