"""Load chart poll files into the nested Bronze table, quarantining malformed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    posexplode_outer,
    when,
    zeroifnull,
)

from chartlake.functions.parsing import read_integer
from chartlake.jobs.run import Run
from chartlake.schemas import RAW_RESPONSES, STRING, record
from chartlake.session import run_concurrently
from chartlake.sources.bronze_files import read_polls
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.sources.scratch import materialize, staged

DAMAGED_TEXT = "damaged_text"
NOT_AN_OBJECT = "item_not_an_object"

_PARTITION_SCHEMA = record(region=STRING, poll_date=STRING, poll_hour=STRING)
NESTED_BRONZE = TableSpec(
    "bronze", "raw_responses", record(RAW_RESPONSES, object_key=STRING), ("region",)
)
UNREADABLE_POLLS = TableSpec(
    "quarantine",
    "unreadable_polls",
    record(
        _PARTITION_SCHEMA, load=STRING, object_key=STRING, reason=STRING, text=STRING
    ),
    ("load",),
)


def filter_responses(polls: DataFrame) -> DataFrame:
    """Return the successfully parsed responses from the output of `read_polls`."""
    return polls.filter(isnull("damaged_text")).select(*NESTED_BRONZE.schema.names)


def quarantine_unreadable(polls: DataFrame, lake: Lake, load_name: str) -> None:
    """Quarantine corrupt records and skipped items from `read_polls`, with their source file."""
    is_corrupt = isnotnull("damaged_text")
    raw_texts = when(is_corrupt, array("damaged_text")).otherwise(col("skipped_items"))
    reason = when(is_corrupt, DAMAGED_TEXT).otherwise(NOT_AN_OBJECT).alias("reason")
    unreadable = polls.select(
        *_PARTITION_SCHEMA.names, "object_key", reason, explode(raw_texts).alias("text")
    )
    lake.table(UNREADABLE_POLLS).put(load_name, unreadable)


def read_valid_responses(root: str, lake: Lake, run: Run) -> DataFrame:
    """Parse the files under `root` once, return the valid responses and quarantine the rest."""
    polls = materialize(read_polls(lake.spark, root))
    quarantine_unreadable(polls, lake, run.job_name)
    return filter_responses(polls)


def load_polls(root: str, lake: Lake, run: Run) -> Table:
    """Overwrite the nested Bronze partitions of the regions that have responses under `root`."""
    bronze = lake.table(NESTED_BRONZE)
    with staged(read_polls(lake.spark, root)) as polls:
        run_concurrently(
            lake.spark,
            lambda: bronze.overwrite_partitions(filter_responses(polls)),
            lambda: quarantine_unreadable(polls, lake, run.job_name),
        )
    return bronze


def summarize_folder_outcomes(lake: Lake, run: Run) -> DataFrame:
    """Summarize the Bronze contents and the run's quarantined records per poll folder."""
    bronze = lake.table(NESTED_BRONZE).read()
    item = col("item")
    reason = col("reason")
    items = bronze.select(
        *_PARTITION_SCHEMA.names, posexplode_outer("items").alias("place", "item")
    )
    items = items.select(
        *_PARTITION_SCHEMA.names,
        (zeroifnull("place") == 0).alias("opens_response"),
        item.isNotNull().alias("is_item"),
        item["id"].alias("video_id"),
        read_integer(item["statistics"]["viewCount"]).alias("views"),
    )
    unreadable = lake.table(UNREADABLE_POLLS).get(run.job_name)
    corrupt_file = when(reason == DAMAGED_TEXT, col("object_key"))
    return (
        items.unionByName(unreadable, allowMissingColumns=True)
        .groupBy(*_PARTITION_SCHEMA.names)
        .agg(
            count_if("opens_response").alias("responses"),
            count_distinct(corrupt_file).alias("damaged_files"),
            count_if("is_item").alias("item_count"),
            count_if(reason == NOT_AN_OBJECT).alias("skipped_items"),
            count_distinct("video_id").alias("videos"),
            zeroifnull(F.sum("views")).alias("total_views"),
        )
    )
