"""Purge withdrawn videos from Silver and Gold."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from chartlake.jobs.gold import GOLD_TABLES, refresh_gold, request_full_refresh
from chartlake.jobs.run import Run
from chartlake.jobs.silver import SILVER_BY_DAY
from chartlake.operators.joins import split_by_key_bitmap
from chartlake.schemas import LONG, STRING, record
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.sources.scratch import staged

log = logging.getLogger(__name__)

# Audit log of table totals before and after each purge.
PURGE_RECEIPTS = TableSpec(
    "control",
    "purge_receipts",
    record(load=STRING, table_name=STRING, region=STRING, row_count=LONG, views=LONG),
    ("load",),
)


def purge_videos(
    videos: DataFrame,
    categories: DataFrame | None,
    lake: Lake,
    run: Run,
    target: TableSpec = SILVER_BY_DAY,
) -> DataFrame:
    """Delete all Silver rows for each `video_id`, refresh Gold and return an audit receipt.

    Only the Silver partitions containing those rows are rewritten. The receipt has each table's row
    count and views per region, before and after. An interrupted purge can be rerun; under the same
    job name, the receipt keeps the baseline recorded before the first attempt.
    """
    silver = lake.table(target)
    receipts = lake.table(PURGE_RECEIPTS)
    before_label = f"{run.job_name}-before"
    after_label = f"{run.job_name}-after"
    if receipts.get(before_label).isEmpty():
        receipts.put(before_label, _compute_table_totals(silver, lake))
    with staged(
        videos.select(col("video_id").cast(STRING)).dropna().distinct()
    ) as videos:
        prefiltered = split_by_key_bitmap(
            silver.read_partitions(silver.partitions()), videos, "video_id"
        )[0]
        if affected_partitions := silver.partitions_of(
            prefiltered.join(videos, "video_id", "semi")
        ):
            request_full_refresh(lake)
            candidate_rows, unmatched_rows = split_by_key_bitmap(
                silver.read_partitions(affected_partitions), videos, "video_id"
            )
            retained_rows = candidate_rows.join(videos, "video_id", "anti").hint(
                "rebalance", *target.partition_by
            )
            silver.rewrite_partitions(
                unmatched_rows.unionByName(retained_rows),
                covering=affected_partitions,
                grouped=True,
            )
    for leftover_copy in silver.leftover_copies():
        log.warning(
            "Remove %s: a stopped run left it, and it may hold erased rows.",
            leftover_copy,
        )
    silver.register(affected_partitions)
    refresh_gold(silver, categories, lake, run)
    receipts.put(after_label, _compute_table_totals(silver, lake))
    totals_before = receipts.get(before_label).toDF(
        "table_name", "region", "rows_before", "views_before"
    )
    totals_after = receipts.get(after_label).toDF(
        "table_name", "region", "rows_after", "views_after"
    )
    comparison = totals_before.join(
        totals_after, ["table_name", "region"], "left"
    ).fillna(0)
    return comparison.select(
        *totals_before.columns[:3], "rows_after", "views_before", "views_after"
    )


def _compute_table_totals(silver: Table, lake: Lake) -> DataFrame:
    dfs = [
        silver.read().select(lit("statistics").alias("table_name"), "region", "views")
    ]
    for spec in GOLD_TABLES:
        dfs.append(
            lake.table(spec).read().select(lit(spec.name), "region", "total_views")
        )
    aggregations = [count("*").alias("row_count"), F.sum("views").alias("views")]
    return (
        reduce(DataFrame.union, dfs).groupBy("table_name", "region").agg(*aggregations)
    )
