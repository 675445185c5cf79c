"""Tests for language identification, using synthetic languages and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from footwatch.llm import queries
from footwatch.llm.language import (
    NgramFeaturizer,
    fit_language_classifier,
    filter_by_language_score,
)
from tests.llm.corpora import Writer, make_documents, with_clashing_columns

# Two languages share an alphabet, so only longer n-grams can distinguish them.
TEXT_GENERATORS = {
    "aa": Writer(1, vocabulary=60),
    "bb": Writer(2, vocabulary=60),
    "el": Writer(3, "αβγδεζηθ", vocabulary=60),
}


@pytest.fixture(scope="module")
def classifier(spark):
    labels = ["aa"] * 400 + ["bb"] * 30 + ["el"] * 8
    rows = [
        (doc_id, TEXT_GENERATORS[lang].text(40), lang)
        for doc_id, lang in enumerate(labels)
    ]
    rows += [
        rows[0],
        (None, "abc", "zz"),
        (-1, None, "zz"),
        (-2, "123", "zz"),
        (-3, "abc", None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows, "lang string"))
    return fit_language_classifier(docs, max_training_rows=70, landmarks=30)


def test_ngram_features_are_binary_case_insensitive_and_independent_per_row():
    def featurize(*texts):
        return next(NgramFeaturizer().presence(pa.array(texts)))

    baseline = featurize("abc de")[0]
    assert (featurize("xyz", "ABC de abc, DE!", "q")[1] == baseline).all()
    assert 0 < np.sum(featurize("cba ed")[0] & baseline) < baseline.sum()


def test_learns_rare_languages_and_marks_texts_without_letters_undetermined(
    spark, classifier
):
    assert classifier.languages == ("aa", "bb", "el")
    cases = [
        (TEXT_GENERATORS[lang].text(size), lang)
        for lang in TEXT_GENERATORS
        for size in (6, 50, 150_000)
    ]
    cases += [cases[0], (None, "und"), ("", "und"), ("12 ?! 😀", "und")]
    docs = make_documents(spark, [(None, *case) for case in cases], "lang string")
    for lang, prediction in docs.select("lang", classifier.predict("text")).collect():
        assert prediction.lang == lang
        assert prediction.score == 0 if lang == "und" else 0.5 < prediction.score <= 1
    filtered_df = filter_by_language_score(with_clashing_columns(docs), classifier)
    assert (filtered_df.count(), filtered_df.columns) == (
        10,
        with_clashing_columns(docs).columns,
    )


def test_untrained_classifier_predicts_undetermined(spark):
    untrained = fit_language_classifier(make_documents(spark, [], "lang string"))
    assert make_documents(spark, [(1, "abc")]).select(
        untrained.predict("text")
    ).first() == (("und", 0),)
    assert make_documents(spark, []).select(untrained.predict("text")).collect() == []


def test_held_out_accuracy_is_unaffected_by_corrupted_held_out_labels(
    spark, data_dir, tmp_path
):
    docs = queries.read_table(spark, str(data_dir / "sf0.01"), "documents")
    corrupted_df = docs.withColumn(
        "lang", when(queries.held_out(), "xx").otherwise(col("lang"))
    )
    corrupted_df.write.parquet(str(tmp_path / "documents.parquet"))
    held_out_df = (
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98
