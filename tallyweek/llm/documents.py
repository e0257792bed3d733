"""Helpers for keying and filtering documents whose IDs may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

DOCUMENT_KEY = ["id", "tag"]
MAX_BROADCAST_BYTES = 64 << 20
# Estimated size of a row with two key columns in a join's hash table.
_ROW_BYTES = 80


def document_key_columns() -> list[Column]:
    """Return two non-null key columns that match for rows with the same ``doc_id`` and ``text``.

    Sorting on them orders documents by ID, nulls last, with the hash breaking ties between different texts.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [doc_id.alias("id"), xxhash64("doc_id", "text").alias("tag")]


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct next to its key to avoid name collisions with intermediate columns."""
    return documents.select(struct("*").alias("row"), *document_key_columns())


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join documents against ``excluded_keys``, which should already be materialized."""
    excluded_keys = broadcast_if_small(excluded_keys.select(DOCUMENT_KEY))
    return (
        wrap_documents(documents)
        .join(excluded_keys, DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )


def broadcast_if_small(df: DataFrame, extra_row_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small, so joins avoid shuffling document text."""
    estimated_bytes = df.agg(F.sum(lit(extra_row_bytes) + _ROW_BYTES)).first()[0] or 0
    return broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df
