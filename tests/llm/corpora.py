"""Test helpers for building synthetic documents and pages and reading input tables as tuples."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from chartlake.schemas import LONG, STRING, record
from chartlake.sources.dataset import create_local_dataframe

DOCUMENT_SCHEMA = record(doc_id=LONG, text=STRING)
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "digest",
        "fingerprint",
        "component",
        "label",
        "score",
        "spans",
        "seed",
    ),
    *("count", "size", "position", "home", "number", "kept", "host", "node", "payload"),
    *("_word", "_bits", "_place", "_row", "token_ids", "shard", "a.b", "c d"),
)


def table(spark: SparkSession, schema: StructType, rows: list[tuple]) -> DataFrame:
    return create_local_dataframe(
        spark, schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the `CONFLICTING_COLUMNS`, each with its own name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) rows, with conflicting columns added."""
    return add_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows).coalesce(3))


def read_input_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of an input table as tuples."""
    rows = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate words from random syllables; different seeds share no long word sequences."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioué"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int = 80) -> str:
    return " ".join(generate_words(seed, count))


def sort_rows(rows) -> list[tuple]:
    """Return DataFrame or plain rows as tuples in a deterministic order for comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def assert_filter_result(
    result: DataFrame, docs: DataFrame, expected: list[tuple]
) -> None:
    """Assert that a filter over `documents` returns the expected rows with all columns intact."""
    assert result.dtypes == docs.dtypes
    assert sort_rows(result) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )
