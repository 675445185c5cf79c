"""Queries that run each corpus operator with production settings on the tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    sha2,
    size,
    struct,
    to_json,
    transform,
    zeroifnull,
)

from footwatch.llm.decontamination import find_contamination
from footwatch.llm.embedding_dedup import find_embedding_components
from footwatch.llm.extraction import extract_main_text
from footwatch.llm.jaccard import jaccard_components
from footwatch.llm.language import fit_language_classifier
from footwatch.llm.mixing import count_copies, compute_document_sizes, plan_mix
from footwatch.llm.pii.detector import fit_on_corpus
from footwatch.llm.pii.rules import BASE_KINDS
from footwatch.llm.sampling import in_fold
from footwatch.llm.substring_dedup import remove_repeated_passages
from footwatch.llm.suffix_dedup import remove_repeated_bytes
from footwatch.llm.toxicity import fit_toxicity_model

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a directory on any file system that Spark supports."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 25% excluded from training and used for evaluation."""
    return in_fold("doc_id", fold=2, folds=4)


def plan_standard_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus, cycling weights 3, 1, 2 and capping each source at 2x."""
    return plan_mix(doc_sizes, weights=(3, 1, 2), budget=1.5, max_rate=2)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    prediction = fit_language_classifier(docs.filter(~held_out())).predict("text")
    return docs.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("best")
    ).select("doc_id", "held_out", col("best.lang").alias("lang_pred"), "best.score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_table(spark, sf_dir, "documents"), width=3, threshold=0.9
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count the standard mix samples per document, with its source's target."""
    doc_sizes = compute_document_sizes(read_table(spark, sf_dir, "documents"))
    sampled_words = col("doc.size") * col("copies")
    return count_copies(doc_sizes, plan_standard_mix(doc_sizes)).select(
        "doc.doc_id",
        "doc.size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII per document, returning counts and a digest of the base spans, plus all spans."""
    docs = read_table(spark, sf_dir, "documents")
    detections = docs.select("doc_id", fit_on_corpus(docs).spans("text").alias("found"))
    base_spans = F.filter("found", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings and return per-document counts and an output digest."""
    return remove_repeated_bytes(
        read_table(spark, sf_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return counts and an output digest."""
    deduped = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), min_words=50
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and highest-coverage item."""
    docs = read_table(spark, sf_dir, "documents")
    matches = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    top_match = F.max(struct("coverage", "verbatim", "item_id")).alias("worst")
    doc_stats = matches.groupBy("doc_id").agg(count("*").alias("items"), top_match)
    return (
        docs.select("doc_id")
        .join(doc_stats, "doc_id", "left")
        .select(
            "doc_id",
            col("items").isNotNull().alias("contaminated"),
            zeroifnull("items").alias("n_items"),
            zeroifnull("worst.coverage").alias("coverage"),
            "worst.item_id",
            "worst.verbatim",
        )
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's edge count and component, at cosine >= 0.98 within its label."""
    return find_embedding_components(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.98
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and flagged sentences."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    scored = docs.select(
        "doc_id", model.judge("text", TOXICITY_THRESHOLD).alias("verdict")
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "verdict.score",
        (col("verdict.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        to_json("verdict.sentences").alias("offending_sentences"),
    )
