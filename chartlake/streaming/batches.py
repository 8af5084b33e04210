"""Micro-batch processing helpers and day-partitioned logs for state shared across batches."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from chartlake.functions.times import utc_day
from chartlake.jobs.run import Run
from chartlake.operators.dedup import drop_exact_duplicates
from chartlake.schemas import DATE, LONG, record
from chartlake.session import run_concurrently
from chartlake.sources.lake import Lake, TableSpec


def drain(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` with each available micro-batch and its ID, then return.

    Each source's progress is checkpointed in the lake under `name` after every batch. An
    interrupted batch is replayed with the same ID, so `process_batch` must be idempotent.

    For a streaming aggregation, each batch contains only the updated groups.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode("update")
    writer = writer.option("checkpointLocation", lake.path("progress", name))
    writer.trigger(availableNow=True).start().awaitTermination()


def load_incremental(
    df: DataFrame,
    lake: Lake,
    run: Run,
    name: str,
    load: Callable[[DataFrame, Run], object],
) -> None:
    """Call `load` on a whole static DataFrame, or on a stream's new rows since checkpoint `name`.

    Micro-batches store their records under that name and their batch ID, so a batch replayed by a
    later run overwrites its earlier output.
    """
    if df.isStreaming:
        stream_run = Run(name, run.started_at)
        drain(
            df,
            lake,
            name,
            lambda batch_df, batch_id: load(batch_df, stream_run.batch(batch_id)),
        )
    else:
        load(df, run)


class DailyAppendLog:
    """A log table partitioned by day and batch ID, so that appends are idempotent."""

    def __init__(self, lake: Lake, name: str, schema: StructType, day: str):
        spec = TableSpec("state", name, record(schema, batch=LONG), (day, "batch"))
        self._table, self._day = lake.table(spec), day

    def add(self, df: DataFrame, batch_id: int) -> set[date]:
        """Write a batch, overwriting any earlier attempt, and return the affected days."""
        table, df = self._table, df.withColumn("batch", lit(batch_id))
        _, written_partitions = run_concurrently(
            table.spark,
            lambda: table.overwrite_partitions(df),
            lambda: table.partitions_of(df),
        )
        return {date.fromisoformat(day) for day, _ in written_partitions}

    def read(self, days: Iterable[date], max_batch_id: int) -> DataFrame:
        """Read the rows for the given days from batches up to and including `max_batch_id`."""
        return self._table.read_partitions(
            (day, batch_id)
            for requested_day in days
            for day, batch_id in self._table.partitions(**{self._day: requested_day})
            if int(batch_id) <= max_batch_id
        )


def deduplicate_polls(
    polls_df: DataFrame, batch_id: int, lake: Lake, name: str
) -> DataFrame:
    """Deduplicate polls within a batch and against earlier batches of the stream `name`.

    A redelivered response keeps its original poll time, so only that day's IDs are compared.
    """
    id_log = DailyAppendLog(
        lake, f"{name}_responses", record(response_id=LONG, poll_day=DATE), "poll_day"
    )
    ids_df = polls_df.select(
        "response_id", utc_day("polled_at").alias("poll_day")
    ).distinct()
    seen_ids_df = id_log.read(id_log.add(ids_df, batch_id), batch_id - 1)
    return drop_exact_duplicates(polls_df, "response_id").join(
        seen_ids_df, "response_id", "anti"
    )
