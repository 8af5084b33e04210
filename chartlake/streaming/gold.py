"""Daily totals, updated incrementally as rows are appended to Silver."""

from pyspark.sql import DataFrame

from chartlake.jobs.gold_refresh import DAILY_TOTALS_SCHEMA
from chartlake.plans.gold import current_day_totals
from chartlake.plans.silver import drop_missing_dates
from chartlake.schemas import DATE, LONG, STRING, TIMESTAMP, record
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.streaming.batches import DailyAppendLog, drain

LIVE_DAILY_TOTALS = TableSpec(
    "gold", "live_daily_totals", DAILY_TOTALS_SCHEMA, ("trending_date",)
)
# Silver columns required to compute the totals.
VERSION_SCHEMA = record(
    video_id=STRING,
    region=STRING,
    trending_date=DATE,
    channel_title=STRING,
    views=LONG,
    likes=LONG,
    comment_count=LONG,
    _processed_at=TIMESTAMP,
)


def follow_daily_totals(appended: DataFrame, lake: Lake) -> Table:
    """Keep the totals of each region and day, counting only the latest version of each key.

    A correction can lower a maximum or take a channel away, which no running sum can undo. So the
    days that a batch touches are recomputed from a narrow log of their versions.
    """
    table = lake.table(LIVE_DAILY_TOTALS)
    version_log = DailyAppendLog(
        lake, "statistics_versions", VERSION_SCHEMA, "trending_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = version_log.add(batch_df, batch_id)
        table.overwrite_partitions(
            current_day_totals(version_log.read(affected_days, batch_id))
        )

    drain(
        drop_missing_dates(appended).select(*VERSION_SCHEMA.names),
        lake,
        table.spec.name,
        process_batch,
    )
    return table
