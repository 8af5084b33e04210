"""Sessionize chart appearances into the continuous periods each video spends on a chart."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from chartlake.functions.times import MICROS_PER_HOUR, period_start, utc_day
from chartlake.operators.joins import split_by_key_bitmap
from chartlake.plans.observations import polls, extract_appearances
from chartlake.schemas import DATE, INT, LONG, STRING, TIMESTAMP, record
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.sources.scratch import Workspace
from chartlake.streaming.batches import drain, deduplicate_polls

CHART_SESSIONS = TableSpec(
    "gold",
    "chart_sessions",
    record(
        video_id=STRING,
        region=STRING,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        sightings=LONG,
        best_position=INT,
        last_batch=LONG,
        last_day=DATE,
    ),
    ("last_day",),
)
# Polls are six hours apart, so a gap longer than this means a poll was missed.
MAX_GAP_HOURS = 9

_SESSION_KEY = ("video_id", "region")


def follow_chart_sessions(responses: DataFrame, lake: Lake) -> Table:
    """Maintain one row per session, extending sessions and merging those a late poll connects.

    Sessions are partitioned by end date. Those that ended well before a batch's earliest poll
    cannot change, so their partitions are pruned. Of the rest, only sessions for videos in the
    batch are shuffled, and only partitions with a changed session are rewritten.
    """
    table = lake.table(CHART_SESSIONS)
    job_name = CHART_SESSIONS.name

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        cutoff_expr = utc_day(F.min("polled_at") - lit(timedelta(hours=MAX_GAP_HOURS)))
        (cutoff_day,) = batch.agg(cutoff_expr.cast("string")).first()
        if cutoff_day is None:
            return
        candidate_partitions = {
            day for day in table.partitions() if day >= (cutoff_day,)
        }
        stored = table.read_partitions(candidate_partitions)
        # Rewrites are atomic, so any row from this batch means it was already committed.
        if stored.filter(col("last_batch") == batch_id).isEmpty():
            appearances = extract_appearances(
                deduplicate_polls(batch, batch_id, lake, job_name)
            )
            _upsert_sessions(
                table, stored, _build_hourly_sessions(appearances, batch_id), batch_id
            )

    drain(polls(responses), lake, job_name, process_batch)
    return table


def _upsert_sessions(
    table: Table, stored: DataFrame, incoming: DataFrame, batch_id: int
) -> None:
    with Workspace() as scratch:
        incoming = scratch.store(incoming)
        candidates = split_by_key_bitmap(stored, incoming, "video_id")[0]
        merged = merge_sessions(
            candidates.unionByName(incoming, allowMissingColumns=True)
        )
        changed = scratch.store(merged.filter(col("last_batch") == batch_id))
        inserts = changed.withColumn("last_day", utc_day("last_seen")).select(
            *stored.columns
        )
        deletes = changed.select(*_SESSION_KEY, inline("absorbed"))
        affected_partitions = table.partitions_of(
            inserts.select("last_day").union(deletes.select("last_day"))
        )
        unchanged = table.read_partitions(affected_partitions).join(
            deletes, [*_SESSION_KEY, "first_seen"], "anti"
        )
        table.rewrite_partitions(
            unchanged.unionByName(inserts), covering=affected_partitions
        )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions per video and region that overlap or are at most `MAX_GAP_HOURS` apart.

    `absorbed` lists the stored sessions (those with a `last_day`) merged into each output row.
    """
    window = Window.partitionBy(*_SESSION_KEY).orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_seen") - unix_micros(previous_end)
    flagged = sessions.withColumn(
        "is_apart", gap_micros > MAX_GAP_HOURS * MICROS_PER_HOUR
    )
    absorbed = collect_list(
        when(isnotnull("last_day"), struct("first_seen", "last_day"))
    )
    return _aggregate_sessions(
        flagged, count_if("is_apart").over(window), absorbed.alias("absorbed")
    )


def _build_hourly_sessions(appearances: DataFrame, batch_id: int) -> DataFrame:
    """Pre-aggregate by video, region and hour, so even hot keys leave few rows to sort."""
    point_sessions = appearances.withColumns(
        {
            "first_seen": col("polled_at"),
            "last_seen": col("polled_at"),
            "sightings": lit(1),
            "best_position": col("position"),
            "last_batch": lit(batch_id),
        }
    )
    return _aggregate_sessions(
        point_sessions, period_start(unix_micros("polled_at"), MICROS_PER_HOUR)
    )


def _aggregate_sessions(
    sessions: DataFrame, group_id: Column, *extra_aggs: Column
) -> DataFrame:
    return (
        sessions.withColumn("part", group_id)
        .groupBy(*_SESSION_KEY, "part")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
            F.min("best_position").alias("best_position"),
            F.max("last_batch").alias("last_batch"),
            *extra_aggs,
        )
        .drop("part")
    )
