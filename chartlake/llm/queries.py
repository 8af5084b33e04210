"""Queries that run each corpus operator on a full table, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    isnotnull,
    length,
    lit,
    sha2,
)

from chartlake.llm import bpe, url_filter, warc
from chartlake.llm.capture_index import merge_runs
from chartlake.llm.decontamination import build_contamination_report
from chartlake.llm.documents import text_or_empty
from chartlake.llm.exact_dedup import find_exact_duplicates
from chartlake.llm.labels import is_held_out, get_training_labels
from chartlake.llm.quality import QUALITY_THRESHOLD, compute_quality_scores
from chartlake.llm.sharding import assign_shards
from chartlake.llm.simhash import find_near_duplicates
from chartlake.llm.substring_dedup import remove_duplicate_substrings
from chartlake.llm.tables import Corpus
from chartlake.llm.toxicity import score_toxicity
from chartlake.sources.dataset import create_local_dataframe
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 40
# Per-document storage overhead in a shard, in addition to the text.
RECORD_OVERHEAD_BYTES = 16
# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and index all pages as WARC, then read them back and return each record's metadata."""
    archive_path = Lake.fresh(spark).path("archives")
    index = merge_runs(warc.write_archives(Corpus(spark, data_dir).pages, archive_path))
    records = warc.read_archives(spark, archive_path)
    size = length("payload").cast("long").alias("size")
    records = records.select(
        "record_id", "record_type", "payload_digest", "refers_to", size
    )
    entries = index.select("record_id", "page_id", "url_key", "capture_no", "sequence")
    records = materialize(entries.join(records, "record_id"))
    responses = records.select("record_id", "page_id", "size")
    responses = responses.toDF("refers_to", "response_page", "response_size")
    is_revisit = isnotnull("refers_to")
    revisits = records.filter(is_revisit).join(responses, "refers_to")
    return revisits.unionByName(
        records.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        coalesce("size", "response_size").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("response_page").alias("refers_to"),
        "url_key",
        "capture_no",
        "sequence",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the token ids and decoded text."""
    round_tripped = bpe.round_trip(col("text"), bpe.Vocabulary.load()).alias("coded")
    decimal_ids = array_join(col("coded.token_ids").cast("array<string>"), " ")
    return (
        Corpus(spark, data_dir)
        .documents.select("doc_id", round_tripped)
        .select(
            "doc_id",
            F.size("coded.token_ids").cast("long").alias("n_tokens"),
            _sha256(decimal_ids).alias("ids_sha256"),
            _sha256(col("coded.decoded")).alias("decoded_sha256"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranking model fitted on the training split."""
    corpus = Corpus(spark, data_dir)
    scores = compute_quality_scores(
        corpus.documents, get_training_labels(corpus.labels, "quality")
    )
    return _predictions(scores, QUALITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and if so which."""
    corpus = Corpus(spark, data_dir)
    return build_contamination_report(corpus.documents, corpus.benchmark)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    corpus = Corpus(spark, data_dir)
    scores = score_toxicity(
        corpus.documents, get_training_labels(corpus.labels, "toxic")
    )
    return _predictions(scores, TOXICITY_THRESHOLD)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards whose row counts differ by at most one."""
    content = text_or_empty().cast("binary")
    doc_stats = Corpus(spark, data_dir).documents.select(
        "doc_id",
        (length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(doc_stats, NUM_SHARDS).select(
        *doc_stats.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate cluster's smallest id."""
    clusters = find_near_duplicates(Corpus(spark, data_dir).documents)
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the exact duplicate with the largest id."""
    docs = Corpus(spark, data_dir).documents.withColumn(
        "text_sha256", _sha256(text_or_empty())
    )
    return find_exact_duplicates(docs, keep="largest", carry=["text_sha256"])


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word sequence duplicated in the corpus and hash the remaining text."""
    cleaned = remove_duplicate_substrings(Corpus(spark, data_dir).documents)
    return cleaned.withColumn("kept_sha256", _sha256(col("text"))).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to its aliases' rules."""
    rules = [dict(zip(url_filter.RULES_SCHEMA.names, rule)) for rule in URL_RULES]
    pages = Corpus(spark, data_dir).pages
    return url_filter.classify_pages(
        pages, create_local_dataframe(spark, url_filter.RULES_SCHEMA, rules)
    )


def _sha256(content: Column) -> Column:
    return sha2(content, 256)


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
