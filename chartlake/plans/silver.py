"""Deduplicate, validate and clean observations to produce one Silver row per key."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from chartlake.functions.parsing import read_any_day, read_iso_day
from chartlake.functions.ratios import per_hundred_views, total_engagements
from chartlake.functions.text import get_matching_labels
from chartlake.functions.times import utc_day
from chartlake.operators.dedup import first_per_key, split_duplicate_candidates
from chartlake.plans import observations as obs
from chartlake.schemas import (
    CLEAN_STATISTICS,
    COUNT_COLUMNS,
    KEY,
    MAX_PLAUSIBLE_VIEWS,
    STRING,
)

INVALID_DATE = "invalid_date"
NEGATIVE_VIEWS = "negative_views"

# Changes to these columns are reported downstream in the change feed.
_TRACKED_COLUMNS = ("title", "channel_title", "category_id", *COUNT_COLUMNS)


def precedence_order() -> list[Column]:
    """Return the deduplication order: polled before exported, then newest, then top position."""
    return [
        (col("source") == obs.NESTED).desc(),
        desc("observed_at"),
        desc("source_id"),
        asc("position"),
    ]


def precedence_key() -> Column:
    """Express `precedence_order` within one source as a struct for aggregates; largest ranks first."""
    return struct("observed_at", "source_id", -col("position"))


def drop_missing_video_ids(observations: DataFrame) -> DataFrame:
    """Drop observations with a null `video_id`, since they cannot be repaired."""
    return observations.filter(isnotnull("video_id"))


def drop_missing_dates(rows: DataFrame) -> DataFrame:
    """Drop rows with a null `trending_date`."""
    return rows.filter(isnotnull("trending_date"))


def winners(observations: DataFrame) -> DataFrame:
    """The best observation of each video, region and day."""
    return first_per_key(
        drop_missing_dates(drop_missing_video_ids(observations)),
        KEY,
        precedence_order(),
    )


def rejection_reason() -> Column:
    """Return the reason an observation fails validation, or null if it is valid."""
    return when(isnull("trending_date"), INVALID_DATE).when(
        col("views") < 0, NEGATIVE_VIEWS
    )


def deduplicate_and_validate(observations: DataFrame) -> DataFrame:
    """Deduplicate observations by precedence and add a `reason` to those that are rejected.

    Undated observations are deduplicated only against their own copies, so one shuffle yields both
    Silver and the quarantine. A top-ranked row with negative views is not replaced by the next one.
    """
    undated_key = when(
        isnull("trending_date"), concat_ws("/", "source", "source_id", "position")
    )
    deduplicated = first_per_key(
        drop_missing_video_ids(observations), [*KEY, undated_key], precedence_order()
    )
    return deduplicated.withColumn("reason", rejection_reason())


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the observations that passed validation, cleaned for Silver."""
    return clean_observations(validated.filter(isnull("reason"))).select(
        *CLEAN_STATISTICS.names
    )


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the observations that failed validation, unmodified, for the quarantine."""
    return validated.filter(isnotnull("reason"))


def with_ratios(rows: DataFrame) -> DataFrame:
    """Add `like_ratio` and `engagement_rate`, unless both columns already exist."""
    if {"like_ratio", "engagement_rate"} <= set(rows.columns):
        return rows
    return rows.withColumns(
        {
            "like_ratio": per_hundred_views("likes"),
            "engagement_rate": per_hundred_views(total_engagements()),
        }
    )


def clean_observations(observations: DataFrame) -> DataFrame:
    """Fill null counts with 0, then add the ratio columns."""
    return with_ratios(observations.fillna(0, list(COUNT_COLUMNS)))


def build_lenient_statistics(
    bronze: DataFrame, regions: Sequence[str], run_date: date
) -> DataFrame:
    """Build Silver rows from a flat or nested Bronze table, keeping null dates and negative views.

    Regions are matched on raw values to allow predicate pushdown. Flat dates may be in dotted or
    ISO format. Polled rows use `run_date` as their date and keep their tags and thumbnails.
    """
    filtered = bronze.filter(col("region").isin(*regions))
    if obs.is_nested(bronze):
        raw_observations = obs.nested_to_raw_observations(
            filtered, tuple(obs.ITEM_FIELDS)
        ).withColumns({"trending_date": lit(run_date), "tags": concat_ws(", ", "tags")})
    else:
        raw_observations = obs.flat_to_raw_observations(filtered, read_any_day)
    deduplicated = first_per_key(
        drop_missing_video_ids(obs.cast_columns(raw_observations)),
        KEY,
        precedence_order(),
    )
    return clean_observations(deduplicated).select(*CLEAN_STATISTICS.names)


def with_repaired_date(quarantined: DataFrame) -> DataFrame:
    """Fill in a null `trending_date` where it can be recovered.

    Flat records are reparsed as ISO dates, and chart items use the UTC date of their poll.
    """
    fallback_date = when(col("source") == obs.NESTED, utc_day("observed_at")).otherwise(
        read_iso_day(trim("raw_date"))
    )
    return quarantined.withColumn(
        "trending_date", coalesce("trending_date", fallback_date)
    )


def with_typed_date(stored: DataFrame) -> DataFrame:
    """Normalize `trending_date`, which other Silver writers store as a string or a second column."""
    if "trending_date_parsed" in stored.columns:
        return stored.withColumn("trending_date", col("trending_date_parsed"))
    if stored.schema["trending_date"].dataType == STRING:
        return stored.withColumn("trending_date", read_any_day(col("trending_date")))
    return stored


def latest_versions(stored: DataFrame) -> DataFrame:
    """Return the last processed row per key of an append-only table, including null-date keys."""
    return first_per_key(stored, KEY, [desc("_processed_at")])


def current_rows(stored: DataFrame) -> DataFrame:
    """Return the last processed row for each video, region and non-null trending date."""
    return latest_versions(drop_missing_dates(stored))


def current_rows_low_shuffle(
    stored: DataFrame, rebalance_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `current_rows` for wide, file-backed rows without shuffling single-version rows.

    Duplicate candidates are shuffled for ranking, then rebalanced on `rebalance_by`, if given.
    """
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        drop_missing_dates(stored), KEY
    )
    latest = current_rows(duplicate_candidates)
    return unique_rows.unionByName(
        latest.hint("rebalance", *rebalance_by) if rebalance_by else latest
    )


def repartition_by_video(current_df: DataFrame) -> DataFrame:
    """Repartition current rows by `video_id` so that all per-video steps share one shuffle.

    Skew is not a concern: each video has at most one current row per region and date.
    """
    return current_df.repartition("video_id")


def current_counts(stored: DataFrame) -> DataFrame:
    """Return the key, category and counts of `current_rows`. Omitting strings avoids a sort."""
    latest_values = [
        max_by(name, "_processed_at").alias(name)
        for name in ("category_id", *COUNT_COLUMNS)
    ]
    return drop_missing_dates(stored).groupBy(*KEY).agg(*latest_values)


def get_latest_row_per_video(rows: DataFrame) -> DataFrame:
    """Return each video's current row with the latest date, breaking ties by ascending region."""
    return first_per_key(rows, ["video_id"], [desc("trending_date"), "region"])


def has_plausible_views(least: int = 0) -> Column:
    """Return whether `views` is between `least` and `MAX_PLAUSIBLE_VIEWS`, inclusive."""
    return col("views").between(least, MAX_PLAUSIBLE_VIEWS)


def build_change_feed(stored: DataFrame, since: Column) -> DataFrame:
    """Return the keys that were inserted, or whose tracked columns changed, at or after `since`.

    A single aggregation selects the old and new versions, so the table is read and shuffled once.
    """
    tracked_values = struct(*_TRACKED_COLUMNS)
    processed_at = col("_processed_at")
    versions = (
        drop_missing_dates(stored)
        .groupBy(*KEY)
        .agg(
            max_by(tracked_values, when(processed_at < since, processed_at)).alias(
                "old"
            ),
            max_by(tracked_values, processed_at).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    key_existed = old.isNotNull()
    change_flags = {
        name: key_existed & ~old[name].eqNullSafe(new[name])
        for name in _TRACKED_COLUMNS
    }
    return versions.filter(~old.eqNullSafe(new)).select(
        *KEY,
        when(key_existed, "update").otherwise("insert").alias("change_type"),
        get_matching_labels(change_flags).alias("changed_columns"),
        old["views"].alias("old_views"),
        new["views"].alias("new_views"),
    )
