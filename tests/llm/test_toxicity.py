"""Tests for toxicity scoring, using a synthetic toxic term and held-out F1 score."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from footwatch.llm import queries
from footwatch.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import Writer, make_documents, with_clashing_columns


def make_labels(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, "doc_id long, toxic int"))


def judge(spark, model, texts):
    docs = with_clashing_columns(make_documents(spark, enumerate(texts)))
    return [
        prediction
        for _, prediction in sorted(
            docs.select("doc_id", model.judge("text")).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    writer = Writer(1)
    rows = [(-1, None), (-2, ""), (None, "zorg")]
    labels = [(-1, 1), (-2, 1), (-9, 1), (None, 1)]
    for doc_id in range(300):
        toxic_sentence = (
            f"{writer.text(3)} zorg{writer.text(3)}." if doc_id % 5 == 0 else ""
        )
        rows.append((doc_id, f"{writer.prose(4)} {toxic_sentence} {writer.prose(4)}"))
        labels.append((doc_id, int(bool(toxic_sentence))))
    docs = with_clashing_columns(make_documents(spark, rows + rows[:9]))
    return fit_toxicity_model(
        docs, make_labels(spark, [*labels, (0, 0), (1, None)]), max_training_rows=200
    )


def test_locates_toxic_sentence_using_only_document_labels(spark, model):
    writer = Writer(1)
    texts = [
        f"😀 {writer.prose(n)} You ZORGLING there! {writer.prose(3)}"
        for n in (3, 15_000)
    ]
    for text, prediction in zip(texts, judge(spark, model, texts)):
        assert [text[start:end] for start, end, _ in prediction.sentences] == [
            "You ZORGLING there"
        ]
        assert prediction.score > 0.8


def test_sentence_scores_combine_by_noisy_or_and_texts_without_words_score_zero(
    spark, model
):
    texts = ["zorg.", "zorg.", "zorg. zorg.", Writer(1).prose(2000), None, "", "?!"]
    once, duplicate, twice, clean, *empty = judge(spark, model, texts)
    assert once == duplicate and twice.score == pytest.approx(1 - (1 - once.score) ** 2)
    assert clean.score < 0.3 and clean.sentences == []
    assert empty == [(0.0, [])] * 3


def test_untrained_model_scores_zero(spark):
    untrained = fit_toxicity_model(make_documents(spark, []), make_labels(spark, []))
    assert judge(spark, untrained, ["zorg"])[0].score == 0
    assert judge(spark, untrained, []) == []


def test_held_out_f1_is_unaffected_by_flipped_held_out_labels(
    spark, data_dir, tmp_path
):
    input_dir = data_dir / "sf0.01"
    labels_df = queries.read_table(spark, str(input_dir), "labels")
    flipped = when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(input_dir / "documents.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    pairs = held_out_df.select("toxic", "predicted").collect()
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.85
