"""Land chart API responses in Bronze and report on ingestion runs.

Documents are stored as JSON Lines, many per file, because one file each would make listings slow.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    from_json,
    transform,
)
from pyspark.sql.types import ArrayType

from chartlake.functions.documents import extract_appended_field, array_size_or_zero
from chartlake.jobs.run import Run
from chartlake.operators.merge import merge_into
from chartlake.plans.calls import (
    CATEGORIES,
    TRENDING,
    build_landing_documents,
    summarize_run_outcomes,
)
from chartlake.schemas import (
    BOOLEAN,
    INGEST_META,
    LONG,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    record,
)
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.sources.scratch import Workspace

CHART_DOCUMENTS = TableSpec(
    "bronze",
    "chart_documents",
    record(value=STRING, region=STRING, date=STRING, hour=STRING),
    ("region", "date", "hour"),
    file_format="text",
)
CATEGORY_DOCUMENTS = TableSpec(
    "bronze",
    "category_documents",
    record(value=STRING, region=STRING, date=STRING),
    ("region", "date"),
    file_format="text",
)

_RUN_SCHEMA = record(load=STRING, run_at=TIMESTAMP, ingestion_id=STRING)
_FAILURES_TYPE = ArrayType(record(region=STRING, failed_call=STRING, error=STRING))
RUN_REPORT = TableSpec(
    "control",
    "ingestion_runs",
    record(
        _RUN_SCHEMA,
        regions=LONG,
        succeeded=LONG,
        failed_trending=STRING_ARRAY,
        failed_categories=STRING_ARRAY,
        alert=BOOLEAN,
        failures=_FAILURES_TYPE,
    ),
    ("load",),
)
RUN_ALERTS = TableSpec(
    "control",
    "ingestion_alerts",
    record(_RUN_SCHEMA, failures=_FAILURES_TYPE),
    ("load",),
)

_CALL_META_SCHEMA = record(INGEST_META, fetched_at=STRING, fetch_id=LONG)
_LANDED_DOCUMENT_SCHEMA = record(
    etag=STRING, items=STRING_ARRAY, ingest_meta=INGEST_META
)


def land_charts(calls: DataFrame, lake: Lake) -> Table:
    """Land the chart document from the latest successful call per region and run."""
    return _land_responses(
        calls, TRENDING, lake.table(CHART_DOCUMENTS), one_per_run=True
    )


def land_category_lists(calls: DataFrame, lake: Lake) -> Table:
    """Land one category list per region and day: that of the last good call."""
    return _land_responses(
        calls, CATEGORIES, lake.table(CATEGORY_DOCUMENTS), one_per_run=False
    )


def _land_responses(
    calls: DataFrame, call_type: str, table: Table, one_per_run: bool
) -> Table:
    meta = extract_appended_field("value", "ingest_meta", _CALL_META_SCHEMA)
    merge_key = ["region", meta["ingestion_id"] if one_per_run else "date"]
    latest_first = [meta["fetched_at"].desc(), meta["fetch_id"].desc()]
    documents = build_landing_documents(calls, call_type)
    with Workspace() as scratch:
        # Merging into a populated table reads the documents twice; materialize to parse only once.
        documents = scratch.store(documents) if table.is_written() else documents
        merge_into(table, documents, merge_key, latest_first)
    return table


def _read_documents(table: Table) -> DataFrame:
    return table.read().withColumn(
        "document", from_json("value", _LANDED_DOCUMENT_SCHEMA)
    )


def read_landed_charts(lake: Lake) -> DataFrame:
    """Return the ingestion metadata and video ids of each landed chart document."""
    video_ids = transform(
        "document.items", lambda item: from_json(item, record(id=STRING))["id"]
    )
    return _read_documents(lake.table(CHART_DOCUMENTS)).select(
        "region",
        "document.ingest_meta.ingestion_id",
        col("date").alias("poll_date"),
        col("hour").alias("poll_hour"),
        "document.ingest_meta.video_count",
        coalesce(array_compact(video_ids), array()).alias("video_ids"),
    )


def read_landed_category_lists(lake: Lake) -> DataFrame:
    """Return the ingestion metadata, ETag and category count of each landed category list."""
    return _read_documents(lake.table(CATEGORY_DOCUMENTS)).select(
        "region",
        col("date").alias("poll_date"),
        "document.ingest_meta.ingestion_id",
        "document.etag",
        array_size_or_zero("document.items").alias("category_count"),
    )


def write_run_report(calls: DataFrame, lake: Lake, run: Run) -> DataFrame:
    """Write and return the outcome of each ingestion run; write alerts for runs with failures."""
    table = lake.table(RUN_REPORT)
    table.put(run.job_name, summarize_run_outcomes(calls))
    report = table.get(run.job_name)
    lake.table(RUN_ALERTS).put(run.job_name, report.filter("alert"))
    return report
