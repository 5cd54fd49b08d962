"""Tests that every query handles empty tables and tables of mostly null or blank values."""

from __future__ import annotations

import pytest

from starcart.llm import queries
from tests.llm.corpus import documents, embeddings

# Expected row count of each query on the blank tables.
EXPECTED_ROW_COUNTS = {
    queries.nearest_embeddings: 2,
    queries.mix_sources: 4,
    queries.pack_documents: 4,
    queries.remove_repeated_passages: 4,
    queries.score_toxicity: 4,
    queries.identify_languages: 4,
    queries.find_personal_data: 4,
    queries.group_near_duplicates: 4,
    queries.group_similar_embeddings: 3,
    queries.shard_documents: 4,
}


@pytest.fixture(scope="module", params=[0, 1], ids=["empty", "blank"])
def tables(spark, request, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    has_rows = request.param
    doc_rows = [
        (None, None, None, None),
        (1, "", "", ""),
        (2, " ", "en", None),
        (2, " ", "en", None),
    ]
    table_dfs = {
        "documents": documents(
            spark,
            doc_rows * has_rows,
            "doc_id BIGINT, text STRING, lang STRING, source STRING",
        ),
        "labels": documents(
            spark, [(None, None), (1, 1), (2, 0)] * has_rows, "doc_id BIGINT, toxic INT"
        ),
        "embeddings": embeddings(
            spark,
            [(None, None), (0, None), (100, [0.0, 1]), (-100, [-0.0, 1])] * has_rows,
        ),
    }
    for name, df in table_dfs.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), has_rows


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS, ids=lambda query: query.__name__)
def test_query_handles_empty_and_blank_tables(spark, tables, query):
    data_dir, has_rows = tables
    assert (
        len(query(spark, data_dir).collect()) == EXPECTED_ROW_COUNTS[query] * has_rows
    )
