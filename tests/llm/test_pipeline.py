"""Tests for the corpus pipeline, using a synthetic corpus with a test case for each stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from footwatch.llm.batches import checkpoint_and_cleanup
from tests.llm.corpora import Writer, make_documents, with_clashing_columns

EXTRA_COLUMNS_DDL = "lang string, source string, n_chars long"
BENCHMARK_ITEM = Writer(1).text(25)


def write_benchmark(spark, output_dir) -> str:
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(output_dir / "benchmark.parquet"))
    return str(output_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    writer = Writer(1)
    writer.words(100)
    original = writer.text(200)
    cases = {
        100: None,
        101: "",
        102: "12345 !!",
        110: original,
        111: original.upper(),
        112: writer.edited(original, 2),
        120: f"{writer.text(40)} {BENCHMARK_ITEM}",
        130: f"{writer.text(40)} made.up@example.com",
        140: writer.text(120_000),
    }
    rows = [
        (doc_id, writer.prose(5), "aa", f"s{doc_id % 3}", None) for doc_id in range(60)
    ]
    rows += [(doc_id, text, None, None, None) for doc_id, text in cases.items()]
    rows += [rows[0], (None, writer.text(30), "aa", "s0", 1)]
    docs = with_clashing_columns(make_documents(spark, rows, EXTRA_COLUMNS_DDL))
    input_dir = write_benchmark(spark, tmp_path)

    id_counts = Counter(row[0] for row in rows)
    dropped_ids_by_stage = [{100, 101, 102}, {111, 112}, {120}, set()]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output_df = checkpoint_and_cleanup(stage(spark, docs, input_dir))
        id_counts -= Counter(dropped_ids)
        assert output_df.dtypes == docs.dtypes
        assert (
            Counter(row.doc_id for row in output_df.select("doc_id").collect())
            == id_counts
        )
        docs = output_df

    redacted = cases[130].replace("made.up@example.com", "[EMAIL]")
    expected_texts = {row[0]: row[1] for row in rows} | {130: redacted}
    for row in docs.collect():
        assert (row.text, row.n_chars) == (
            expected_texts[row.doc_id],
            len(expected_texts[row.doc_id]),
        )
    mixed_counts = Counter(
        row.doc_id for row in corpus_pipeline.mix(spark, docs, input_dir).collect()
    )
    assert all(
        mixed_counts[doc_id] == 2 * id_counts[doc_id] for doc_id in [None, *range(60)]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, write_benchmark(spark, tmp_path)).collect() == []


def test_sample_corpus_output_has_no_duplicates_or_email_addresses(spark, data_dir):
    mixed_df = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    texts = [row.text for row in mixed_df.filter("copy = 1").collect()]
    assert 130 < len(texts) == len(set(texts)) < 200
    assert not any("@" in text for text in texts)
