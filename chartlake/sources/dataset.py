"""Readers for the source tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from chartlake import schemas

log = logging.getLogger(__name__)

# Exceptions raised when a table is missing or corrupt.
READ_ERRORS = (PySparkException, Py4JJavaError, FileNotFoundError)


def open_table(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read `location` as a Parquet path if it contains a slash, otherwise as a catalog table."""
    if "/" not in location:
        df = spark.table(location)
        return df.to(schema) if schema else df
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(location)


def try_open_table(spark: SparkSession, location: str) -> DataFrame | None:
    """Like `open_table`, but warn and return None if the table cannot be opened."""
    try:
        return open_table(spark, location)
    except READ_ERRORS as error:
        log.warning("Going on without %s: %s", location, summarize_error(error))
        return None


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, without the stack trace."""
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error
    return str(cause).strip().partition("\n")[0]


def create_local_dataframe(
    spark: SparkSession, schema: StructType, rows: Sequence[Mapping[str, Any]] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from local rows, using Arrow to avoid Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Dataset:
    """A directory of source tables, each stored as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def open(self, name: str, schema: StructType) -> DataFrame:
        """Read the named table, keeping only the columns and nested fields in `schema`."""
        return open_table(self.spark, self.location(name), schema)

    @property
    def raw_statistics(self) -> DataFrame:
        """Bronze: the flat export records, as unparsed strings."""
        return self.open("raw_statistics", schemas.RAW_STATISTICS)

    @property
    def raw_responses(self) -> DataFrame:
        """Bronze: the polled charts, one row per delivered response."""
        return self.open("raw_responses", schemas.RAW_RESPONSES)

    @property
    def fetch_results(self) -> DataFrame:
        """The chart API request log, with response bodies or errors."""
        return self.open("fetch_results", schemas.FETCH_RESULTS)

    @property
    def csv_uploads(self) -> DataFrame:
        """Uploaded CSV exports awaiting ingestion."""
        return self.open("csv_uploads", schemas.CSV_UPLOADS)

    @property
    def category_files(self) -> DataFrame:
        """File arrival notifications for category lists, with the file contents."""
        return self.open("category_files", schemas.CATEGORY_FILES)

    @property
    def stored_statistics(self) -> DataFrame:
        """Silver statistics appended by previous runs. A key can have multiple versions."""
        return self.open("stored_statistics", schemas.STORED_STATISTICS)

    @property
    def stored_categories(self) -> DataFrame:
        """Silver category lists, one row per region and entry."""
        return self.open("stored_categories", schemas.STORED_CATEGORIES)

    @property
    def category_lookup(self) -> DataFrame | None:
        """The category lists with their stored schema, or None if the table is unreadable."""
        return try_open_table(self.spark, self.location("stored_categories"))
