"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from chartlake.operators.joins import split_by_key_bitmap
from chartlake.sources.scratch import materialize

Columns = Sequence[Column | str]


def top_per_key(
    df: DataFrame, key_cols: Columns, order_by: Columns, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key in the given order, numbered from 1 in `rank_col`.

    Spark also applies the limit in each task before the shuffle, so a hot key shuffles at most
    `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(df: DataFrame, key_cols: Columns, order_by: Columns) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value."""
    return top_per_key(df, key_cols, order_by, 1, "_place").drop("_place")


def drop_exact_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate on `id_col`, assuming that rows with the same value are identical."""
    return first_per_key(df, [id_col], [id_col])


def split_duplicate_candidates(
    df: DataFrame, key_cols: Columns
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be duplicated and those whose key is unique.

    Only a hash of each key is shuffled. `df` is scanned several times, so it should be file-backed.
    """
    hashed = df.withColumn("_key", xxhash64(*key_cols))
    duplicate_keys = materialize(
        hashed.groupBy("_key").count().filter(col("count") > 1).select("_key")
    )
    candidates, unique = split_by_key_bitmap(hashed, duplicate_keys, "_key")
    return candidates.drop("_key"), unique.drop("_key")
