"""Builders for synthetic source rows with valid defaults, so tests set only relevant fields."""

import json
from datetime import UTC, date, datetime, timedelta
from random import Random

from pyspark.sql import DataFrame, SparkSession

from chartlake import schemas
from chartlake.sources.dataset import create_local_dataframe

BASE_DATE = date(2024, 4, 20)


def at(hours: float = 0) -> datetime:
    """Return the UTC timestamp `hours` hours after midnight on `BASE_DATE`."""
    return datetime(2024, 4, 20, tzinfo=UTC) + timedelta(hours=hours)


def day(offset: int) -> date:
    """Return the date `offset` days after `BASE_DATE`."""
    return BASE_DATE + timedelta(days=offset)


def flat(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of flat export records with sequential record IDs."""
    defaults = {
        "video_id": "v",
        "trending_date": "24.20.04",
        "region": "us",
        "arrived_at": at(),
    }
    defaults |= {
        "title": "Title",
        "channel_title": "Channel",
        "category_id": "1",
        "views": "100",
    }
    records = [defaults | {"record_id": index} | row for index, row in enumerate(rows)]
    return create_local_dataframe(spark, schemas.RAW_STATISTICS, records)


def item(video_id: str | None = "v", views: str | None = "100", **snippet) -> dict:
    """Build one item of a chart poll response."""
    snippet = {"title": "Title", "channelTitle": "Channel", "categoryId": "1"} | snippet
    return {"id": video_id, "snippet": snippet, "statistics": {"viewCount": views}}


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of chart poll responses with sequential response IDs."""
    defaults = {
        "region": "us",
        "poll_date": "2024-04-20",
        "poll_hour": "00",
        "items": [item()],
    }
    defaults |= {"polled_at": at(), "arrived_at": at()}
    records = [
        defaults | {"response_id": index} | row for index, row in enumerate(rows)
    ]
    return create_local_dataframe(spark, schemas.RAW_RESPONSES, records)


def calls(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of logged chart API calls with sequential fetch IDs."""
    defaults = {
        "run_at": at(8),
        "region": "US",
        "kind": "trending",
        "fetched_at": at(8),
        "body": "{}",
    }
    records = [defaults | {"fetch_id": index} | row for index, row in enumerate(rows)]
    return create_local_dataframe(spark, schemas.FETCH_RESULTS, records)


def make_category_json(*entries: tuple[str | None, str | None]) -> str:
    """Build the JSON body of a category file from (id, title) pairs."""
    return json.dumps(
        {"items": [{"id": key, "snippet": {"title": name}} for key, name in entries]}
    )


def category_files(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of category file notifications with sequential file IDs."""
    defaults = {"object_key": "lists/region%3Dus/list.json", "arrived_at": at()}
    defaults |= {"body": make_category_json(("1", "Music"))}
    records = [defaults | {"file_id": index} | row for index, row in enumerate(rows)]
    return create_local_dataframe(spark, schemas.CATEGORY_FILES, records)


def stored(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame with the schema of an append-mode Silver table."""
    defaults = {
        "video_id": "v",
        "region": "us",
        "trending_date": BASE_DATE,
        "title": "Title",
    }
    defaults |= {
        "channel_title": "Channel",
        "category_id": 1,
        **dict.fromkeys(schemas.COUNT_COLUMNS, 0),
    }
    defaults |= {"views": 100, "_processed_at": at(), "_job_name": "earlier"}
    return create_local_dataframe(
        spark, schemas.STORED_STATISTICS, [defaults | row for row in rows]
    )


def make_videos_with_descriptions(count: int, length: int) -> list[dict]:
    """Build rows for distinct videos with random descriptions that defeat shuffle compression."""
    descriptions = (Random(seed).randbytes(length // 2).hex() for seed in range(count))
    return [
        {"video_id": f"v{i}", "description": text}
        for i, text in enumerate(descriptions)
    ]


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns, sorted nulls first, as tuples (or scalars for a single column)."""
    sorted_rows = rows.select(*columns).orderBy(*columns).toArrow().to_pylist()
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]]
        for row in sorted_rows
    ]
