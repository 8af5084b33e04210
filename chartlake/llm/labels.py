"""Helpers for document labels and the held-out fold, which must never be used for training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, exp


def is_held_out(num_folds: int = 4, held_out_fold: int = 2) -> Column:
    """Flag rows in the held-out fold by the CRC-32 of `doc_id` as a string. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(held_out_fold)


def get_training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Select `doc_id` and `label_column` (aliased to `label`), excluding the held-out fold."""
    return labels.filter(~is_held_out()).select(
        "doc_id", col(label_column).alias("label")
    )


def get_valid_labels(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one binary `label` per labelled `doc_id` in `docs`.

    Drops null ids, labels other than 0 or 1, and documents with conflicting labels.
    """
    label = col("label").cast("int")
    return (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .drop("highest")
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability between 0 and 1."""
    return 1 / (1 + exp(-log_odds))
