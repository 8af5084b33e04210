"""Test that documents can be distinguished without unique IDs."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, format_string, lit

from chartlake.llm.documents import select_key_and_text, exclude_documents
from chartlake.sources.scratch import materialize


def test_excludes_only_matching_documents_in_large_corpus_with_null_ids(spark):
    text = format_string("made-up text %d", "id").alias("text")
    docs = spark.range(400_000).select(
        "id", lit(None).cast("long").alias("doc_id"), text
    )
    excluded_keys_df = materialize(
        select_key_and_text(docs.filter("id < 200000")).select("key")
    )
    assert exclude_documents(docs, excluded_keys_df).agg(
        F.min("id"), count("*")
    ).first() == (200_000, 200_000)
