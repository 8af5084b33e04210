"""Schemas and related constants for the source and Silver tables."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
STRING_ARRAY = ArrayType(STRING)


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of `bases`, followed by `fields` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def prune_schema(data_type: DataType, paths: Collection[str]) -> DataType:
    """Prune a struct or array of structs to the fields at the given dotted paths."""
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, paths))
    selected_fields = {}
    for field in data_type:
        nested_paths = [
            path.partition(".")[2]
            for path in paths
            if path.startswith(f"{field.name}.")
        ]
        if field.name in paths:
            selected_fields[field.name] = field.dataType
        elif nested_paths:
            selected_fields[field.name] = prune_schema(field.dataType, nested_paths)
    return record(**selected_fields)


# Regions whose charts are ingested.
REGIONS = ("us", "gb", "ca", "de", "fr", "in", "jp", "kr", "mx", "ru")
# Default regions for the single-table load.
CORE_REGIONS = ("ca", "gb", "us", "in")
# No real video has more views than this.
MAX_PLAUSIBLE_VIEWS = 50_000_000_000

# Silver grain: one row per video, region and chart date.
KEY = ("video_id", "region", "trending_date")
REGION_DAY_KEY = ("region", "trending_date")
COUNT_COLUMNS = ("views", "likes", "dislikes", "comment_count")
FLAG_COLUMNS = ("comments_disabled", "ratings_disabled", "video_error_or_removed")

# The columns of a flat export, in file order.
FLAT_COLUMNS = (
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    *COUNT_COLUMNS,
    "thumbnail_link",
    *FLAG_COLUMNS,
    "description",
)
FLAT_RECORD = record(**dict.fromkeys(FLAT_COLUMNS, STRING))

CHART_ITEM = record(
    id=STRING,
    snippet=record(
        title=STRING,
        channelTitle=STRING,
        categoryId=STRING,
        publishedAt=STRING,
        description=STRING,
        tags=STRING_ARRAY,
        thumbnails=record(default=record(url=STRING)),
    ),
    statistics=record(viewCount=STRING, likeCount=STRING, commentCount=STRING),
)
INGEST_META = record(
    ingestion_id=STRING,
    region=STRING,
    ingestion_timestamp=STRING,
    video_count=LONG,
    source=STRING,
)
CHART_DOCUMENT = record(items=ArrayType(CHART_ITEM), ingest_meta=INGEST_META)
CATEGORY_ENTRY = record(
    kind=STRING,
    etag=STRING,
    id=STRING,
    snippet=record(channelId=STRING, title=STRING, assignable=BOOLEAN),
)

RAW_STATISTICS = record(
    FLAT_RECORD, record_id=LONG, region=STRING, arrived_at=TIMESTAMP
)
RAW_RESPONSES = record(
    CHART_DOCUMENT,
    response_id=LONG,
    region=STRING,
    poll_date=STRING,
    poll_hour=STRING,
    polled_at=TIMESTAMP,
    arrived_at=TIMESTAMP,
)
FETCH_RESULTS = record(
    fetch_id=LONG,
    run_at=TIMESTAMP,
    region=STRING,
    kind=STRING,
    fetched_at=TIMESTAMP,
    error_text=STRING,
    body=STRING,
)
CSV_UPLOADS = record(
    upload_id=LONG, object_key=STRING, uploaded_at=TIMESTAMP, body=STRING
)
CATEGORY_FILES = record(
    file_id=LONG, object_key=STRING, arrived_at=TIMESTAMP, body=STRING
)

STATISTICS = record(
    video_id=STRING,
    region=STRING,
    trending_date=DATE,
    title=STRING,
    channel_title=STRING,
    category_id=LONG,
    publish_time=STRING,
    tags=STRING,
    **dict.fromkeys(COUNT_COLUMNS, LONG),
    thumbnail_link=STRING,
    **dict.fromkeys(FLAG_COLUMNS, BOOLEAN),
    description=STRING,
)
CLEAN_STATISTICS = record(STATISTICS, like_ratio=DOUBLE, engagement_rate=DOUBLE)
RUN_METADATA = record(_processed_at=TIMESTAMP, _job_name=STRING)
STORED_STATISTICS = record(STATISTICS, RUN_METADATA)
# Lineage fields used to rank observations that share a key.
ORIGIN = record(
    source=STRING, source_id=LONG, position=INT, observed_at=TIMESTAMP, raw_date=STRING
)

CATEGORY = record(
    region=STRING,
    id=STRING,
    kind=STRING,
    etag=STRING,
    snippet_channel_id=STRING,
    snippet_title=STRING,
    snippet_assignable=BOOLEAN,
    _source_file=STRING,
)
STORED_CATEGORIES = record(CATEGORY, _ingestion_timestamp=STRING)
