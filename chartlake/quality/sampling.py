"""Null rate checks estimated from a uniform sample."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from chartlake.functions.ratios import percent
from chartlake.quality.gate import (
    DEFAULT_THRESHOLDS,
    CheckedTable,
    Thresholds,
    is_missing,
)
from chartlake.sources.scratch import materialize

SAMPLE_SIZE = 10_000
_SAMPLE_HASH_RANGE = 2**62


def sample_uniformly(
    df: DataFrame, columns: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample `columns` from exactly `size` rows of a Parquet table, or all rows if it has fewer.

    Each row is hashed with its file and row index, and the lowest hashes are selected. Files are
    identified by a content checksum plus an index among identical files. Duplicate rows are thus
    sampled independently, and the result does not depend on file names, splits or task retries.
    High hashes are filtered out first, so only about twice `size` rows reach the final sort.
    """
    row_hash = xxhash64("_metadata.row_index", to_json(struct(*columns))).alias(
        "_content"
    )
    hashed_df = df.select(*columns, col("_metadata.file_path").alias("_file"), row_hash)
    files_df = hashed_df.groupBy("_file").agg(
        bit_xor("_content").alias("_sum"), count("*").alias("_n")
    )
    copy_number = row_number().over(Window.partitionBy("_sum").orderBy("_file"))
    files_df = materialize(files_df.withColumn("_copy", copy_number))
    sample_hash = pmod(
        xxhash64(lit(seed), "_sum", "_copy", "_content"), lit(_SAMPLE_HASH_RANGE)
    )
    candidate_fraction = (2 * size + 100) / (files_df.agg(F.sum("_n")).first()[0] or 1)
    candidates_df = hashed_df.join(files_df, "_file").select(
        *columns, sample_hash.alias("_ticket")
    )
    candidates_df = candidates_df.filter(
        col("_ticket") <= math.ceil(min(candidate_fraction, 1) * _SAMPLE_HASH_RANGE)
    )
    return candidates_df.orderBy("_ticket").limit(size).drop("_ticket")


def check_sampled_nulls(
    table: CheckedTable,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each critical column's sampled null percentage and whether it passes."""
    sample_df = sample_uniformly(table.open(), table.critical_columns, size, seed)
    null_rates = [
        struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            count("*").alias("sample_rows"),
            zeroifnull(
                percent(count_if(is_missing(sample_df, name)), count("*"))
            ).alias("null_pct"),
        )
        for name in table.critical_columns
    ]
    checks_df = sample_df.agg(array(*null_rates).alias("shares")).select(
        inline("shares")
    )
    return checks_df.withColumn("passed", col("null_pct") <= limits.max_null_pct)
