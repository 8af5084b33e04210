"""Build the three Gold tables from Silver and keep them in sync with it."""

import json
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from chartlake.jobs.run import Run
from chartlake.plans import gold as plan
from chartlake.plans.categories import (
    UNKNOWN_CATEGORY,
    build_category_lookup,
    with_category_name,
)
from chartlake.plans.silver import with_typed_date
from chartlake.schemas import (
    DATE,
    INT,
    LONG,
    DOUBLE,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    record,
)
from chartlake.session import run_concurrently
from chartlake.sources.lake import Lake, Table, TableSpec

TRENDING_ANALYTICS = TableSpec(
    "gold",
    "trending_analytics",
    record(
        region=STRING,
        trending_date=DATE,
        total_videos=LONG,
        total_views=LONG,
        total_likes=LONG,
        total_dislikes=LONG,
        total_comments=LONG,
        avg_views_per_video=DOUBLE,
        avg_like_ratio=DOUBLE,
        avg_engagement_rate=DOUBLE,
        max_views=LONG,
        unique_channels=LONG,
        unique_categories=LONG,
        _aggregated_at=TIMESTAMP,
    ),
    ("region",),
)
CHANNEL_ANALYTICS = TableSpec(
    "gold",
    "channel_analytics",
    record(
        region=STRING,
        channel_title=STRING,
        total_videos=LONG,
        total_views=LONG,
        total_likes=LONG,
        total_comments=LONG,
        avg_views_per_video=DOUBLE,
        avg_engagement_rate=DOUBLE,
        peak_views=LONG,
        times_trending=LONG,
        first_trending=DATE,
        last_trending=DATE,
        categories=STRING_ARRAY,
        rank_in_region=INT,
        _aggregated_at=TIMESTAMP,
    ),
    ("region",),
)
CATEGORY_ANALYTICS = TableSpec(
    "gold",
    "category_analytics",
    record(
        region=STRING,
        trending_date=DATE,
        category_id=LONG,
        category_name=STRING,
        video_count=LONG,
        total_views=LONG,
        total_likes=LONG,
        total_comments=LONG,
        avg_engagement_rate=DOUBLE,
        unique_channels=LONG,
        view_share_pct=DOUBLE,
        _aggregated_at=TIMESTAMP,
    ),
    ("region",),
)
GOLD_TABLES = (TRENDING_ANALYTICS, CHANNEL_ANALYTICS, CATEGORY_ANALYTICS)

# Sidecar file of a Silver table, listing the days changed since the last Gold refresh.
_CHANGED_DAYS_FILE = "_changed_days"
# Marker in the Gold folder naming the Silver table it is in sync with, except for those days.
_UPSTREAM_MARKER_FILE = "_follows"


def publish(df: DataFrame, spec: TableSpec, lake: Lake, run: Run) -> Table:
    """Add the run timestamp to an aggregate, overwrite its partitions and register the table."""
    table = lake.table(spec)
    table.overwrite_partitions(_with_aggregated_at(df, run))
    table.register()
    return table


def _with_aggregated_at(df: DataFrame, run: Run) -> DataFrame:
    return df.withColumn("_aggregated_at", lit(run.started_at))


def build_gold(
    statistics: DataFrame, categories: DataFrame | None, lake: Lake, run: Run
) -> list[Table]:
    """Publish the daily, channel and category tables; without categories all names are unknown.

    The three are built concurrently, each with its own scan: they need so few Silver columns that
    rereading them is cheaper than caching.
    """
    statistics, category_lookup = with_typed_date(statistics), build_category_lookup(
        categories
    )
    request_full_refresh(lake)
    return run_concurrently(
        lake.spark,
        lambda: publish(
            plan.trending_totals(statistics), TRENDING_ANALYTICS, lake, run
        ),
        lambda: publish(
            plan.channel_totals(statistics, category_lookup),
            CHANNEL_ANALYTICS,
            lake,
            run,
        ),
        lambda: publish(
            plan.category_totals(statistics, category_lookup),
            CATEGORY_ANALYTICS,
            lake,
            run,
        ),
    )


def request_full_refresh(lake: Lake) -> None:
    """Make the next `refresh_gold` recompute all days."""
    if lake.folder("gold").has(_UPSTREAM_MARKER_FILE):
        lake.folder("gold").write_text(_UPSTREAM_MARKER_FILE, "")


def record_changed_days(silver: Table, df: DataFrame) -> set[str]:
    """Record the days in `df` for `refresh_gold` and return them as ISO date strings.

    Call this before writing the rows to Silver. Every row must have a `trending_date`.
    """
    days = {
        day.isoformat() for (day,) in df.select("trending_date").distinct().collect()
    }
    silver.folder.write_text(
        _CHANGED_DAYS_FILE, json.dumps(sorted(days | _read_changed_days(silver)))
    )
    return days


def _read_changed_days(silver: Table) -> set[str]:
    return set(json.loads(silver.folder.read_text(_CHANGED_DAYS_FILE) or "[]"))


def refresh_gold(
    silver: Table, categories: DataFrame | None, lake: Lake, run: Run
) -> None:
    """Sync the three Gold tables with a Silver table and the current category names.

    In the daily and category tables, only the days tracked by `record_changed_days` are recomputed,
    and category renames are applied to existing rows. Channel totals span all days, so any change
    rebuilds them. If nothing changed, nothing is written. If Gold was last built another way, it is
    fully rebuilt. The changed days are cleared last, so an interrupted refresh is safe to rerun.
    """
    daily_table, channel_table, category_table = map(lake.table, GOLD_TABLES)
    statistics = silver.read()
    category_lookup = build_category_lookup(categories)
    changed_days = _read_changed_days(silver)
    is_incremental = (
        lake.folder("gold").read_text(_UPSTREAM_MARKER_FILE) == silver.spec.name
    )
    is_changed_day = col("trending_date").isin(
        list(map(date.fromisoformat, changed_days))
    )
    needs_refresh = is_changed_day if is_incremental else lit(True)

    def read_unchanged_rows(table: Table) -> DataFrame:
        return table.read_partitions(table.partitions()).filter(~needs_refresh)

    def rewrite_table(
        table: Table, recomputed: DataFrame, retained: DataFrame | None = None
    ) -> None:
        recomputed = _with_aggregated_at(recomputed, run)
        table.replace_all(
            recomputed if retained is None else retained.unionByName(recomputed)
        )
        table.register()

    def refresh_daily() -> None:
        rewrite_table(
            daily_table,
            plan.trending_totals(statistics.filter(needs_refresh)),
            read_unchanged_rows(daily_table),
        )

    def refresh_channels() -> None:
        rewrite_table(channel_table, plan.channel_totals(statistics, category_lookup))

    def refresh_categories() -> None:
        renamed = with_category_name(
            read_unchanged_rows(category_table).drop("category_name"), category_lookup
        )
        rewrite_table(
            category_table,
            plan.category_totals(statistics.filter(needs_refresh), category_lookup),
            renamed,
        )

    if changed_days or not is_incremental:
        run_concurrently(
            lake.spark, refresh_daily, refresh_channels, refresh_categories
        )
        lake.folder("gold").write_text(_UPSTREAM_MARKER_FILE, silver.spec.name)
        silver.folder.write_text(_CHANGED_DAYS_FILE, "")
    elif _has_stale_category_names(category_table, category_lookup):
        # Refresh the category table last: a retry can only detect this change from its stale names.
        refresh_channels()
        refresh_categories()


def _has_stale_category_names(
    category_table: Table, category_lookup: DataFrame | None
) -> bool:
    existing = category_table.read().withColumnRenamed("category_name", "former_name")
    return (
        not with_category_name(existing, category_lookup)
        .filter("category_name <> former_name")
        .isEmpty()
    )


def control_totals(table: Table) -> DataFrame:
    """Return a Gold table's row count, total views and any unknown-category views per region.

    Total views must reconcile across all three tables.
    """
    unknown_views = lit(None).cast("bigint")
    if "category_name" in table.spec.schema.names:
        is_unknown = col("category_name") == UNKNOWN_CATEGORY
        unknown_views = when(is_unknown, col("total_views")).otherwise(0)
    return (
        table.read()
        .groupBy(lit(table.spec.name).alias("table_name"), "region")
        .agg(
            count("*").alias("row_count"),
            F.sum("total_views").alias("total_views"),
            F.sum(unknown_views).alias("unknown_views"),
        )
    )
