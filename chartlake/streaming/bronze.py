"""Streaming ingestion of CSV exports and JSON polls into Bronze."""

from pyspark.sql import DataFrame

from chartlake.jobs.polls import NESTED_BRONZE, quarantine_unreadable, filter_responses
from chartlake.jobs.uploads import FLAT_BRONZE, quarantine_malformed
from chartlake.schemas import LONG, record
from chartlake.sources.bronze_files import with_record_id
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.sources.scratch import staged
from chartlake.streaming.batches import drain

ARRIVED_RECORDS = TableSpec(
    "bronze", "arrived_records", record(FLAT_BRONZE.schema, batch=LONG), ("batch",)
)
ARRIVED_RESPONSES = TableSpec(
    "bronze", "arrived_responses", record(NESTED_BRONZE.schema, batch=LONG), ("batch",)
)


def append_exports(records: DataFrame, lake: Lake) -> Table:
    """Append valid records from `stream_exports` to Bronze and quarantine malformed ones.

    Each batch adds a partition directory, so the table can be a file source for the Silver streams.
    """
    table = lake.table(ARRIVED_RECORDS)
    name = ARRIVED_RECORDS.name

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(with_record_id(batch_df)) as parsed_df:
            table.put(
                batch_id, quarantine_malformed(parsed_df, lake, f"{name}-{batch_id}")
            )

    drain(records, lake, name, append_batch)
    return table


def append_polls(polls: DataFrame, lake: Lake) -> Table:
    """Append responses from `stream_polls` to Bronze and quarantine unreadable ones."""
    table = lake.table(ARRIVED_RESPONSES)
    name = ARRIVED_RESPONSES.name

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as parsed_df:
            quarantine_unreadable(parsed_df, lake, f"{name}-{batch_id}")
            table.put(batch_id, filter_responses(parsed_df))

    drain(polls, lake, name, append_batch)
    return table
