"""Tests that every corpus query handles empty tables and all-null rows."""

import pytest
from pyspark.sql.types import StructType

from tallyweek.llm import queries
from tests.support import rows, write_parquet

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
# Expected values of each query's leading output columns for an all-null input row.
EXPECTED_FOR_NULL_INPUT = {
    queries.benchmark_leaks: (None, False, []),
    queries.repeated_substrings: (None, 0, 0, 0),
    queries.archived_pages: (
        None,
        0,
        "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        "response",
        None,
    ),
    queries.deduplicated_lines: (None, None, 0),
    queries.near_duplicate_classes: (None, 0, None, 0),
    queries.document_languages: (None, False, "und", 0.0),
    queries.toxicity_scores: (None, False, 0.0, 0),
    queries.nearest_embeddings: (),
    queries.piece_tokens: (None, [], 0, True),
    queries.quality_scores: (None, False, 0.0, 0),
}


@pytest.mark.parametrize("count", [0, 2])
@pytest.mark.parametrize(
    "query", EXPECTED_FOR_NULL_INPUT, ids=lambda query: query.__name__
)
def test_handles_empty_and_all_null_tables(spark, tmp_path, query, count):
    for name, ddl in TABLE_SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        write_parquet(
            tmp_path / f"{name}.parquet", schema, [(None,) * len(schema)] * count
        )
    expected = EXPECTED_FOR_NULL_INPUT[query]
    assert [row[: len(expected)] for row in rows(query(spark, str(tmp_path)))] == [
        expected
    ] * count * bool(expected)
