"""Tables updated incrementally from the stream of chart poll responses."""

import json
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    timestamp_micros,
    unix_micros,
)

from chartlake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    period_start,
    utc_day,
)
from chartlake.operators.dedup import first_per_key
from chartlake.operators.joins import split_by_key_bitmap
from chartlake.plans.observations import extract_typed_items, polls, extract_appearances
from chartlake.schemas import DATE, INT, LONG, STRING, TIMESTAMP, record
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.sources.scratch import Workspace
from chartlake.streaming.batches import DailyAppendLog, drain, deduplicate_polls

POLL_ITEMS = TableSpec(
    "silver",
    "poll_items",
    record(
        response_id=LONG,
        chart_position=INT,
        region=STRING,
        polled_at=TIMESTAMP,
        video_id=STRING,
        channel_title=STRING,
        category_id=LONG,
        views=LONG,
        likes=LONG,
        comment_count=LONG,
        batch=LONG,
    ),
    ("region", "batch"),
)
CHANNEL_WINDOWS = TableSpec(
    "gold",
    "channel_windows",
    record(
        window_start=TIMESTAMP,
        region=STRING,
        channel_title=STRING,
        sightings=LONG,
        videos=LONG,
        top10_sightings=LONG,
        best_position=INT,
        start_day=DATE,
    ),
    ("start_day",),
)
VIEW_MILESTONES = TableSpec(
    "gold",
    "view_milestones",
    record(
        video_id=STRING,
        milestone=LONG,
        reached_at=TIMESTAMP,
        region=STRING,
        views=LONG,
        response_id=LONG,
        reached_day=DATE,
    ),
    ("reached_day",),
)
TRENDING_NOW = TableSpec(
    "gold",
    "trending_now",
    record(
        region=STRING,
        video_id=STRING,
        last_seen=TIMESTAMP,
        chart_position=INT,
        title=STRING,
        channel_title=STRING,
        views=LONG,
        response_id=LONG,
    ),
    ("region",),
)

MILESTONES = (100_000, 1_000_000, 10_000_000, 100_000_000)

# Chart item fields that each job reads in addition to the video ID.
POLL_ITEM_FIELDS = ("channel_title", "category_id", "views", "likes", "comment_count")
WINDOW_FIELDS = ("channel_title",)
MILESTONE_FIELDS = ("views",)
TRENDING_NOW_FIELDS = ("title", "channel_title", "views")

_SLOT_HOURS = 6
_SLOT_COUNTS_SCHEMA = record(
    slot=TIMESTAMP,
    region=STRING,
    channel_title=STRING,
    video_id=STRING,
    sightings=LONG,
    top10_sightings=LONG,
    best_position=INT,
    poll_day=DATE,
)
_WATERMARKS = "_clocks"


def append_poll_items(responses: DataFrame, lake: Lake) -> Table:
    """Append one row per chart item, deduplicating redelivered responses."""
    table = lake.table(POLL_ITEMS)
    name = POLL_ITEMS.name

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        items_df = extract_typed_items(
            deduplicate_polls(batch_df, batch_id, lake, name)
        )
        extra_cols = {"chart_position": col("position"), "batch": lit(batch_id)}
        table.overwrite_partitions(items_df.withColumns(extra_cols))

    drain(polls(responses, POLL_ITEM_FIELDS), lake, name, append_batch)
    return table


def follow_channel_windows(responses: DataFrame, lake: Lake) -> Table:
    """Maintain per-channel chart metrics over 24-hour windows that slide every six hours.

    Appearances are logged as counts per video and six-hour slot. Distinct video counts are not
    additive, so the windows that overlap a batch's days are recomputed from that log.
    """
    table = lake.table(CHANNEL_WINDOWS)
    name = CHANNEL_WINDOWS.name
    slot_log = DailyAppendLog(lake, "channel_slots", _SLOT_COUNTS_SCHEMA, "poll_day")
    one_day = timedelta(days=1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        appearances_df = extract_appearances(
            deduplicate_polls(batch_df, batch_id, lake, name)
        )
        affected_days = slot_log.add(_aggregate_slots(appearances_df), batch_id)
        start_days = affected_days | {day - one_day for day in affected_days}
        windows_df = _aggregate_windows(
            slot_log.read(
                start_days | {day + one_day for day in affected_days}, batch_id
            )
        )
        table.overwrite_partitions(
            windows_df.filter(col("start_day").isin(list(start_days)))
        )

    drain(polls(responses, WINDOW_FIELDS), lake, name, process_batch)
    return table


def _aggregate_slots(appearances_df: DataFrame) -> DataFrame:
    slot = period_start(unix_micros("polled_at"), _SLOT_HOURS * MICROS_PER_HOUR)
    return (
        appearances_df.filter(isnotnull("channel_title"))
        .groupBy(
            timestamp_micros(slot).alias("slot"), "region", "channel_title", "video_id"
        )
        .agg(
            count("*").alias("sightings"),
            count_if(col("position") <= 10).alias("top10_sightings"),
            F.min("position").alias("best_position"),
        )
        .withColumn("poll_day", utc_day("slot"))
    )


def _aggregate_windows(slot_counts_df: DataFrame) -> DataFrame:
    window = F.window("slot", "24 hours", f"{_SLOT_HOURS} hours")
    return (
        slot_counts_df.groupBy(
            window["start"].alias("window_start"), "region", "channel_title"
        )
        .agg(
            F.sum("sightings").alias("sightings"),
            count_distinct("video_id").alias("videos"),
            F.sum("top10_sightings").alias("top10_sightings"),
            F.min("best_position").alias("best_position"),
        )
        .withColumn("start_day", utc_day("window_start"))
    )


def follow_view_milestones(responses: DataFrame, lake: Lake) -> Table:
    """Maintain each video's earliest chart appearance at or above each view milestone.

    Stored milestones are shuffled only for videos in the batch. A day partition is rewritten only
    if it gains a milestone, or loses one because of a late-arriving poll.
    """
    table = lake.table(VIEW_MILESTONES)
    key_cols = ["video_id", "milestone"]
    order_cols = ["reached_at", "response_id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace() as workspace:
            candidates_df = workspace.store(
                first_per_key(_find_reached_milestones(batch_df), key_cols, order_cols)
            )
            existing_df = split_by_key_bitmap(table.read(), candidates_df, "video_id")[
                0
            ].select(
                *key_cols,
                struct(*order_cols).alias("held"),
                col("reached_day").alias("held_day"),
            )
            is_new_or_earlier = isnull("held") | (struct(*order_cols) < col("held"))
            upserts_df = workspace.store(
                candidates_df.join(existing_df, key_cols, "left").filter(
                    is_new_or_earlier
                )
            )
            affected_days = explode(array_compact(array("reached_day", "held_day")))
            affected_partitions = table.partitions_of(
                upserts_df.select(affected_days.alias("reached_day"))
            )
            unchanged_df = table.read_partitions(affected_partitions).join(
                upserts_df, key_cols, "anti"
            )
            merged_df = unchanged_df.unionByName(
                upserts_df.select(*unchanged_df.columns)
            )
            table.rewrite_partitions(merged_df, covering=affected_partitions)

    drain(
        extract_appearances(polls(responses, MILESTONE_FIELDS)),
        lake,
        VIEW_MILESTONES.name,
        process_batch,
    )
    return table


def _find_reached_milestones(appearances_df: DataFrame) -> DataFrame:
    milestone = explode(lit(list(MILESTONES)).cast("array<bigint>"))
    reached_df = appearances_df.withColumn("milestone", milestone).filter(
        col("views") >= col("milestone")
    )
    return reached_df.withColumns(
        {"reached_at": col("polled_at"), "reached_day": utc_day("polled_at")}
    )


def follow_trending_now(responses: DataFrame, lake: Lake) -> Table:
    """Maintain each video's latest appearance per region until it is a day behind the watermark.

    A region's watermark is its latest poll time, including polls with no items. Watermarks only
    advance and are persisted with the table, so a late poll cannot restore an expired video.
    """
    table = lake.table(TRENDING_NOW)
    latest_first = [desc("last_seen"), desc("response_id"), "chart_position"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermarks = _advance_watermarks(table, batch_df)
        if not watermarks:
            return
        watermark_map = map_from_arrays(
            lit(list(watermarks)), lit(list(watermarks.values()))
        )
        is_recent = (
            watermark_map[col("region")] - unix_micros("last_seen") < MICROS_PER_DAY
        )
        affected_partitions = [(region,) for region in watermarks]
        unexpired_df = table.read_partitions(affected_partitions).filter(is_recent)
        incoming_df = extract_typed_items(batch_df.filter(is_recent)).filter(
            isnotnull("video_id")
        )
        candidates_df = unexpired_df.unionByName(
            incoming_df.withColumnRenamed("position", "chart_position")
        )
        latest_df = first_per_key(candidates_df, ["video_id", "region"], latest_first)
        table.rewrite_partitions(latest_df, covering=affected_partitions)

    polls_df = polls(responses, TRENDING_NOW_FIELDS)
    drain(
        polls_df.withColumnRenamed("polled_at", "last_seen"),
        lake,
        TRENDING_NOW.name,
        process_batch,
    )
    return table


def _advance_watermarks(table: Table, batch_df: DataFrame) -> dict[str, int]:
    """Advance and persist the watermarks of a batch's regions, returning them in microseconds."""
    saved = json.loads(table.folder.read_text(_WATERMARKS) or "{}")
    latest_poll_times = (
        batch_df.groupBy("region").agg(unix_micros(F.max("last_seen"))).collect()
    )
    updated = {
        region: max(micros, saved.get(region, micros))
        for region, micros in latest_poll_times
    }
    table.folder.write_text(_WATERMARKS, json.dumps(saved | updated))
    return updated
