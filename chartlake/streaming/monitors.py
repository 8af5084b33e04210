"""Streaming monitors for flat export data quality and unmatched API calls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, isnull

from chartlake.functions.times import month_start, utc_day
from chartlake.operators.merge import merge_into
from chartlake.plans.calls import validate_calls, pair_calls
from chartlake.plans.observations import build_flat_observations
from chartlake.quality.bronze_audits import quality_aggregates
from chartlake.quality.gate import DEFAULT_THRESHOLDS, Thresholds
from chartlake.schemas import (
    DATE,
    BOOLEAN,
    KEY,
    LONG,
    DOUBLE,
    STRING,
    TIMESTAMP,
    record,
)
from chartlake.session import run_concurrently
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.sources.scratch import staged
from chartlake.streaming.batches import DailyAppendLog, drain

# Flat export columns read by the delivery monitor.
MONITORED_COLUMNS = ("record_id", "arrived_at", *KEY, "title", "channel_title", "views")
# The monitor's state is tiny, and Spark fixes the number of state partitions on the first run.
MONITOR_SPARK_CONF = {"spark.sql.shuffle.partitions": "4"}
_NULL_COUNT_COLUMNS = ("null_video_ids", "null_titles", "null_channels", "null_views")
_DAILY_QUALITY_SCHEMA = record(
    region=STRING,
    arrival_date=DATE,
    row_count=LONG,
    **dict.fromkeys(_NULL_COUNT_COLUMNS, LONG),
    invalid_dates=LONG,
    out_of_range=LONG,
    alert=BOOLEAN,
)
DELIVERY_QUALITY = TableSpec(
    "control",
    "delivery_quality",
    record(_DAILY_QUALITY_SCHEMA, month_start=DATE),
    ("month_start",),
)
DELIVERY_ALERTS = TableSpec(
    "control", "delivery_alerts", record(_DAILY_QUALITY_SCHEMA, batch=LONG), ("batch",)
)

_CALL_SCHEMA = record(fetch_id=LONG, run_at=TIMESTAMP, region=STRING)
_VALIDATED_CALL_SCHEMA = record(
    _CALL_SCHEMA, kind=STRING, fetched_at=TIMESTAMP, good=BOOLEAN, run_day=DATE
)
CALL_PAIRS = TableSpec(
    "control",
    "call_pairs",
    record(
        _CALL_SCHEMA, partner_id=LONG, wait_seconds=DOUBLE, status=STRING, run_day=DATE
    ),
    ("run_day",),
)


def watch_deliveries(
    flat: DataFrame, lake: Lake, limits: Thresholds = DEFAULT_THRESHOLDS
) -> Table:
    """Keep fault counts per region and day of delivery, and log an alert when a limit is broken.

    There is one small row per region and day, so Spark's state store holds the running counts. Open
    the stream in a session with `WATCH_SETTINGS` to keep that store in few files.
    """
    table = lake.table(DELIVERY_QUALITY)
    key_cols = ["region", "arrival_date"]
    counts_df = (
        build_flat_observations(flat.select(*MONITORED_COLUMNS))
        .groupBy("region", utc_day("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("row_count"),
            *quality_aggregates(),
            count_if(isnull("trending_date")).alias("invalid_dates"),
            count_if(~col("views").between(0, limits.max_views)).alias("out_of_range"),
        )
    )
    should_alert = (
        (col("row_count") < limits.min_rows)
        | (
            100 * greatest(*_NULL_COUNT_COLUMNS)
            > limits.max_null_pct * col("row_count")
        )
        | (greatest("invalid_dates", "out_of_range") > 0)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as updates_df:
            run_concurrently(
                lake.spark,
                lambda: merge_into(table, updates_df, key_cols),
                lambda: lake.table(DELIVERY_ALERTS).put(
                    batch_id, updates_df.filter("alert")
                ),
            )

    metrics_df = counts_df.withColumns(
        {"alert": should_alert, "month_start": month_start("arrival_date")}
    )
    drain(metrics_df, lake, DELIVERY_QUALITY.name, process_batch)
    return table


def follow_call_pairs(
    chart_calls: DataFrame, category_calls: DataFrame, lake: Lake
) -> Table:
    """Incrementally pair each valid chart call with the category call that follows it.

    Calls can arrive out of order, and a late one can be a better match, so pairs for the run days
    affected by a batch are recomputed from a call log that omits response bodies.
    """
    table = lake.table(CALL_PAIRS)
    call_log = DailyAppendLog(lake, "calls", _VALIDATED_CALL_SCHEMA, "run_day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pairs_df = pair_calls(call_log.read(call_log.add(batch_df, batch_id), batch_id))
        table.overwrite_partitions(pairs_df.withColumn("run_day", utc_day("run_at")))

    validated_df = validate_calls(chart_calls.unionByName(category_calls))
    projected_df = validated_df.withColumn("run_day", utc_day("run_at")).select(
        *_VALIDATED_CALL_SCHEMA.names
    )
    drain(projected_df, lake, CALL_PAIRS.name, process_batch)
    return table
