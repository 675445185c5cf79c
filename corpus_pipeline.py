"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the output of the previous stage, and the source table
directory. Columns outside the ``documents`` schema pass through, duplicate rows are preserved, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from footwatch.llm.decontamination import drop_contaminated
from footwatch.llm.jaccard import drop_near_duplicates
from footwatch.llm.language import fit_language_classifier, filter_by_language_score
from footwatch.llm.mixing import compute_document_sizes, mix_sources
from footwatch.llm.pii.detector import fit_on_corpus
from footwatch.llm.queries import read_table, plan_standard_mix
from footwatch.sources.folders import new_scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is confidently identified by a classifier trained on ``lang``.

    Documents whose text is null or has no letters are dropped. A null or incorrect ``lang`` alone
    does not drop a document, but if no row is labeled there is no training data and the result is
    empty.
    """
    return filter_by_language_score(docs, fit_language_classifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles.

    The smallest ``doc_id`` in each cluster is kept. Documents with no words or a null ID are not
    clustered and are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Rows with no text or ID are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. Null text stays null."""
    redacted_df = docs.withColumn("text", fit_on_corpus(docs).redacted("text"))
    return redacted_df.withColumn("n_chars", char_length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to the standard mix. Null counts as its own source."""
    return mix_sources(docs, plan_standard_mix(compute_document_sizes(docs)))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir`` and
    read back, so losing an executor recomputes at most the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
