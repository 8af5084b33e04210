"""Refresh Gold incrementally, so cost scales with new Silver data rather than the full table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros

from chartlake.functions.times import month_start
from chartlake.operators.joins import null_safe_join, split_by_key_bitmap
from chartlake.operators.merge import merge_into
from chartlake.plans import gold as plan
from chartlake.plans.silver import drop_missing_dates
from chartlake.schemas import DATE, INT, LONG, REGION_DAY_KEY, STRING, TIMESTAMP, record
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.sources.scratch import Workspace, staged

DAILY_TOTALS_SCHEMA = record(
    region=STRING,
    trending_date=DATE,
    total_videos=LONG,
    total_views=LONG,
    total_likes=LONG,
    total_comments=LONG,
    max_views=LONG,
    unique_channels=LONG,
)
DAILY_TOTALS = TableSpec(
    "gold",
    "daily_totals",
    record(
        DAILY_TOTALS_SCHEMA,
        last_processed_at=TIMESTAMP,
        replaced_views=LONG,
        month_start=DATE,
    ),
    ("region", "month_start"),
)

_CHANNEL_TOTALS_SCHEMA = record(
    region=STRING,
    channel_title=STRING,
    total_videos=LONG,
    total_views=LONG,
    peak_views=LONG,
    times_trending=LONG,
    first_trending=DATE,
    last_trending=DATE,
)
CHANNEL_TOTALS = TableSpec(
    "gold",
    "channel_totals",
    record(_CHANNEL_TOTALS_SCHEMA, rank_in_region=INT),
    ("region",),
)
# Batches alternate between two slots, so the last committed batch's totals are never overwritten.
_CHANNEL_TOTALS_STATE = TableSpec(
    "state", "channel_totals", record(_CHANNEL_TOTALS_SCHEMA, slot=INT), ("slot",)
)
# Level k holds the new videos from 2**k batches. Levels merge like carries in a binary counter, so
# n batches leave O(log n) partitions to read, none of which a retried batch overwrites.
_COUNTED_VIDEO_SCHEMA = record(region=STRING, channel_title=STRING, video_id=STRING)
_COUNTED_VIDEOS = TableSpec(
    "state",
    "counted_videos",
    record(_COUNTED_VIDEO_SCHEMA, level=INT),
    ("level",),
    rebalance=False,
)

_CHECKPOINT_FILE = "_taken_in"


def refresh_daily_totals(statistics: DataFrame, lake: Lake) -> Table:
    """Recompute the regions and days that have rows processed since the last refresh.

    Only the latest version of each key is counted. A recomputed row keeps its previous total in
    `replaced_views`. The high-water mark is checkpointed last, so an interrupted refresh is safe to
    rerun. Runs must become visible in Silver atomically and in `_processed_at` order.
    """
    table = lake.table(DAILY_TOTALS)
    new_rows = drop_missing_dates(statistics)
    if checkpoint := table.folder.read_text(_CHECKPOINT_FILE):
        new_rows = new_rows.filter(
            col("_processed_at") > timestamp_micros(lit(int(checkpoint)))
        )
    last_processed_at = F.max("_processed_at").alias("last_processed_at")
    with staged(
        new_rows.groupBy(*REGION_DAY_KEY).agg(last_processed_at)
    ) as changed_keys:
        changed_days, high_water_mark = changed_keys.agg(
            collect_set("trending_date"), unix_micros(F.max("last_processed_at"))
        ).first()
        if changed_days:
            merge_into(
                table,
                _recompute_daily_totals(statistics, changed_keys, changed_days, table),
                REGION_DAY_KEY,
            )
            table.folder.write_text(_CHECKPOINT_FILE, str(high_water_mark))
    return table


def _recompute_daily_totals(
    statistics: DataFrame, changed_keys: DataFrame, changed_days: list, table: Table
) -> DataFrame:
    join_key = list(REGION_DAY_KEY)
    # The date filter prunes the scan; the semi join then narrows it to the changed regions.
    affected_rows = statistics.filter(col("trending_date").isin(changed_days)).join(
        changed_keys, join_key, "semi"
    )
    previous_totals = table.read().select(
        *join_key, col("total_views").alias("replaced_views")
    )
    totals = (
        plan.current_day_totals(affected_rows)
        .join(changed_keys, join_key)
        .join(previous_totals, join_key, "left")
    )
    return totals.withColumn("month_start", month_start("trending_date"))


def refresh_channel_totals(batch: DataFrame, batch_no: int, lake: Lake) -> Table:
    """Add a batch of Silver rows, numbered from 1, to the all-time channel totals and ranks.

    Uses the saved totals and the set of already counted videos instead of rereading earlier rows.
    From that set, only the batch's own videos are shuffled. A committed batch is skipped, and an
    interrupted one can be retried.
    """
    table = lake.table(CHANNEL_TOTALS)
    last_batch_no = int(table.folder.read_text(_CHECKPOINT_FILE) or 0)
    if batch_no <= last_batch_no:
        return table
    if batch_no != last_batch_no + 1:
        raise ValueError(
            f"Batch {last_batch_no + 1} must be taken in before batch {batch_no}."
        )
    totals_state = lake.table(_CHANNEL_TOTALS_STATE)
    video_state = lake.table(_COUNTED_VIDEOS)
    partial_totals = plan.video_totals(batch).to(
        record(_CHANNEL_TOTALS_SCHEMA, video_id=STRING)
    )
    with Workspace() as scratch:
        videos = scratch.store(partial_totals)
        seen_videos = split_by_key_bitmap(
            _get_counted_videos(video_state, last_batch_no), videos, "video_id"
        )[0]
        new_videos = videos.select(*_COUNTED_VIDEO_SCHEMA.names)
        new_videos = scratch.store(
            null_safe_join(new_videos, seen_videos, new_videos.columns, "anti")
        )
        carried_videos = _get_counted_videos(video_state, last_batch_no & ~batch_no)
        video_state.put(
            (batch_no & ~last_batch_no).bit_length() - 1,
            carried_videos.unionByName(new_videos),
        )
        new_videos = new_videos.select(*plan.CHANNEL_KEY, lit(1).alias("total_videos"))
        combined = totals_state.get(last_batch_no % 2).unionByName(
            videos.drop("video_id")
        )
        combined = combined.unionByName(new_videos, allowMissingColumns=True)
        video_count = F.sum("total_videos").alias("total_videos")
        totals_state.put(
            batch_no % 2,
            combined.groupBy(*plan.CHANNEL_KEY).agg(
                video_count, *plan.channel_aggregates()
            ),
        )
    table.overwrite_partitions(plan.with_rank_in_region(totals_state.get(batch_no % 2)))
    table.folder.write_text(_CHECKPOINT_FILE, str(batch_no))
    return table


def _get_counted_videos(video_state: Table, level_mask: int) -> DataFrame:
    """Read the counted videos from each level whose bit is set in `level_mask`."""
    levels = [
        (str(level),)
        for level in range(level_mask.bit_length())
        if level_mask >> level & 1
    ]
    return video_state.read_partitions(levels).drop("level")
