"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and tokenize.

Every stage takes a Spark session, the previous stage's output and the data directory. All but the
last return a subset of their input rows with all columns unchanged, regardless of column names.
Null texts are treated as empty, so at most one is retained. Duplicate rows are reduced to one. Null
ids are allowed and rank last during deduplication. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from chartlake.llm.bpe import Vocabulary, tokenize
from chartlake.llm.decontamination import drop_contaminated
from chartlake.llm.exact_dedup import drop_exact_duplicates
from chartlake.llm.labels import get_training_labels
from chartlake.llm.quality import drop_low_quality
from chartlake.llm.simhash import drop_near_duplicates
from chartlake.llm.tables import Corpus
from chartlake.session import start_session
from chartlake.sources.scratch import Workspace, materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a ranking model trained on the corpus's quality labels."""
    return drop_low_quality(
        docs, get_training_labels(Corpus(spark, sf_dir).labels, "quality")
    )


def keep_one_per_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_per_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, linked by SimHash Hamming distance <= 3."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its byte-level BPE `token_ids` and token count, `n_tokens`."""
    return tokenize(docs, Vocabulary.load())


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", keep_one_per_text),
    ("simhash_near_dedup", keep_one_per_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory, then deleted once the
    next stage's output is written.
    """
    docs = Corpus(spark, sf_dir).documents
    *filters, (_, final_stage) = STAGES
    with Workspace() as scratch:
        for _, stage in filters:
            filtered_docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(docs)
            docs = filtered_docs
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(start_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
