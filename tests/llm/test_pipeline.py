"""Test the corpus pipeline per stage and end to end. The injected documents are synthetic."""

from pyspark.sql.functions import col, isnull

import corpus_pipeline
from chartlake.llm.bpe import Vocabulary, decode
from chartlake.sources.scratch import materialize
from tests.llm.corpora import sort_rows, documents, read_input_columns


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folders):
    folder = folders["sf0.01"]
    texts = dict(read_input_columns(folder, "documents", "doc_id", "text"))
    labels = dict(read_input_columns(folder, "labels", "doc_id", "quality"))
    items = [text for (text,) in read_input_columns(folder, "benchmark", "text")]
    high_quality = [
        texts[doc_id]
        for doc_id, label in labels.items()
        if label and len(texts[doc_id]) > 3000
    ]
    # Reverse the word order so these high-quality texts match nothing in the corpus or benchmark.
    unseen = [
        " ".join(reversed(text.split(" "))) for text in dict.fromkeys(high_quality)
    ]
    drops_by_stage = {
        "quality_classifier": [(-1, unseen[0].replace(" ", "### "))],
        "exact_dedup": [(-3, unseen[1]), (-7, unseen[4]), (None, unseen[1])],
        "simhash_near_dedup": [(-4, unseen[2] + "\n")],
        "benchmark_decontamination": [(-6, f"{unseen[3]} {items[0]}")],
    }
    clean = [(-2, unseen[1]), (-5, unseen[2]), (-7, unseen[4]), (None, unseen[5])]
    pending_drops = [row for rows in drops_by_stage.values() for row in rows]
    base_rows = [(doc_id, texts[doc_id]) for doc_id in labels] + [
        (5000, None),
        (5001, ""),
    ]
    docs = source_df = documents(spark, base_rows + clean + pending_drops)
    is_injected = isnull("doc_id") | (col("doc_id") < 0)
    *filters, (_, encode) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(drops_by_stage)
    for name, stage in filters:
        docs = materialize(stage(spark, docs, folder))
        pending_drops = pending_drops[len(drops_by_stage[name]) :]
        assert docs.dtypes == source_df.dtypes
        assert sort_rows(
            docs.filter(is_injected).select("doc_id", "text")
        ) == sort_rows(clean + pending_drops)
    text = decode(col("token_ids"), Vocabulary.load()).cast("string")
    assert sort_rows(encode(spark, docs, folder).select("doc_id", text)) == sort_rows(
        docs["doc_id", "text"]
    )


def test_every_stage_handles_empty_input(spark, folders):
    for _, stage in corpus_pipeline.STAGES:
        assert sort_rows(stage(spark, documents(spark, []), folders["sf0.001"])) == []


def test_pipeline_output_is_deduplicated_decontaminated_and_high_quality(
    spark, folders
):
    folder = folders["sf0.01"]
    texts = dict(read_input_columns(folder, "documents", "doc_id", "text"))
    labels = dict(read_input_columns(folder, "labels", "doc_id", "quality"))
    items = [text for (text,) in read_input_columns(folder, "benchmark", "text")]
    output_texts = [
        texts[row.doc_id] for row in corpus_pipeline.run(spark, folder).collect()
    ]
    assert len(output_texts) == len(set(output_texts))
    assert not any(item in text for text in output_texts for item in items)
    low_quality, high_quality = (
        {texts[doc_id] for doc_id in labels if labels[doc_id] == label}
        for label in (0, 1)
    )
    high_quality = {
        text for text in high_quality if not any(item in text for item in items)
    }
    assert len(low_quality & set(output_texts)) < 0.05 * len(low_quality)
    assert len(high_quality & set(output_texts)) > 0.95 * len(high_quality)
