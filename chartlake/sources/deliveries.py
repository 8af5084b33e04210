"""Replay an archived table as a sequence of incremental file deliveries."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, unix_micros
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from chartlake.session import run_concurrently
from chartlake.sources.scratch import TempFolder

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def compute_time_boundaries(
    df: DataFrame, time_col: str, num_splits: int
) -> list[datetime]:
    """Return the timestamps that divide the rows into splits of roughly equal size."""
    quantiles = [i / num_splits for i in range(1, num_splits)]
    (boundaries,) = df.agg(
        percentile_approx(unix_micros(time_col), quantiles, 100)
    ).first()
    return [
        _EPOCH + timedelta(microseconds=micros)
        for micros in boundaries or [0] * len(quantiles)
    ]


def split_by_time(
    df: DataFrame, time_col: str, boundaries: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Yield one DataFrame per `[start, end)` time range. The first and last ranges are unbounded."""
    for start, end in pairwise([None, *boundaries, None]):
        split_df = df if start is None else df.filter(col(time_col) >= start)
        yield split_df if end is None else split_df.filter(col(time_col) < end)


def create_stream_reader(
    spark: SparkSession, bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that accepts new files of any age, with an optional batch size limit."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, or from the directories matching a glob pattern."""
    return create_stream_reader(spark, bytes_per_batch).schema(schema).parquet(path)


def simulate_deliveries(
    df: DataFrame,
    landing_dir: str,
    time_col: str,
    boundaries: Sequence[datetime] | None = None,
) -> Iterator[DataFrame]:
    """Add rows to `landing_dir` one delivery at a time, yielding a stream over it after each.

    The rows are split at `boundaries`, or into three roughly equal deliveries by default. These are
    written concurrently to a sibling staging directory, then moved in one at a time.
    """
    spark = df.sparkSession

    def stage_delivery(split_df: DataFrame) -> TempFolder:
        staging_dir = TempFolder(spark, f"{landing_dir}-waiting")
        split_df.write.parquet(staging_dir.location)
        return staging_dir

    splits = split_by_time(
        df,
        time_col,
        compute_time_boundaries(df, time_col, 3) if boundaries is None else boundaries,
    )
    for staging_dir in run_concurrently(
        spark, *[partial(stage_delivery, split_df) for split_df in splits]
    ):
        staging_dir.move_into(landing_dir)
        yield read_file_stream(spark, f"{landing_dir}/*", df.schema)
