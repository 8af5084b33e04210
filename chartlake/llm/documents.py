"""Helpers for keying documents and joining results back to them without shuffling every text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from chartlake.operators.joins import split_by_key_bitmap


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> Column:
    """Build a composite key from `doc_id` and a 64-bit hash of the text. Unlike the id alone, it
    is never null and distinguishes different texts with duplicate or missing ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("text_hash"))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the `key` and `text` of each document."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a `row` struct so derived `columns` can be added without name collisions."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def join_annotations(df: DataFrame, annotations: DataFrame, key: str) -> DataFrame:
    """Left join wide rows to sparse, materialized annotations, shuffling only candidate matches."""
    candidates, unmatched = split_by_key_bitmap(df, annotations, key)
    return candidates.join(annotations, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows of `docs` whose `document_key` is a `key` in the materialized `excluded_keys`."""
    candidates, unmatched = split_by_key_bitmap(
        pack_rows(docs, key=document_key()), excluded_keys, "key"
    )
    return (
        candidates.join(excluded_keys, "key", "anti")
        .unionByName(unmatched)
        .select("row.*")
    )
