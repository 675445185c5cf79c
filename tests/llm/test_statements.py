"""Tests that corpus queries with a reference SQL statement return exactly the same results."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql.functions import col, transform, when

from footwatch.llm import queries, statements
from tests.compare import assert_rows_equal, assert_scalable_plan

SQL_BY_QUERY = {
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    queries.near_duplicate_embeddings: statements.NEAR_DUPLICATE_EMBEDDINGS_SQL,
}


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory) -> str:
    """Write the smallest sample tables, adding null texts and near-duplicate embeddings."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    sample_dir = str(data_dir / "sf0.001")
    docs = queries.read_table(spark, sample_dir, "documents")
    docs = docs.withColumn("text", when(col("doc_id") % 50 > 0, col("text")))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")

    embeddings_df = queries.read_table(spark, sample_dir, "embeddings")
    perturbed = transform(
        "embedding", lambda x: (x + col("vec_id") % 5 / 100).cast("float")
    )
    duplicates_df = embeddings_df.withColumn("embedding", perturbed).withColumn(
        "vec_id", -1 - col("vec_id")
    )
    embeddings_df.union(duplicates_df).write.parquet(f"{corpus_dir}/embeddings.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet/*.parquet").create_view(
                table
            )
        expected = connection.sql(SQL_BY_QUERY[query])
        result = query(spark, folder)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
    assert_scalable_plan(result)
