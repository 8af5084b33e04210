"""Bronze file I/O: CSV exports, landed polls and category lists in `region=` partitions.

A directory may mix file formats and nesting depths, which Spark's partition discovery rejects.
Type inference would also turn hour `08` into 8. The readers therefore extract partition values
from each file's path as strings.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    transform,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from chartlake import schemas
from chartlake.functions import csv_text, paths
from chartlake.functions.documents import (
    extract_appended_field,
    with_pushdown_barrier,
    with_parsed_document,
    with_parsed_items,
)
from chartlake.functions.parsing import read_instant
from chartlake.schemas import LONG, STRING, TIMESTAMP, record
from chartlake.sources.deliveries import create_stream_reader
from chartlake.sources.filesystem import Folder

_Reader = DataFrameReader | DataStreamReader

_POLL_FILE_PATTERN = r"(?i)(\.json|/hour=[^/]*/part-[^/]*\.txt)\z"
# Spark part files are always JSON Lines and can be large, so they are split across tasks.
_SPARK_PART_FILE_PATTERN = r"/part-\d+-[0-9a-f-]{36}[^/]*\z"
_ENVELOPE_SCHEMA = record(
    ingest_meta=schemas.INGEST_META,
    response_id=LONG,
    polled_at=TIMESTAMP,
    arrived_at=TIMESTAMP,
)
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's `body` as the UTF-8 file `root/name`. Names must be unique and path-safe.

    Spark's writers generate their own file names, so executors write through PyArrow filesystems
    instead. Each file is written to a temporary path and then renamed, so task retries are safe.
    """
    target = Folder(files_df.sparkSession, root)
    target.create()
    root_uri = re.sub(r"\As3a:", "s3:", target.uri())

    def write_batches(batches):
        import uuid

        from pyarrow import fs

        filesystem, base_path = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for name, body in zip(
                batch["name"].to_pylist(), batch["body"], strict=True
            ):
                parent_dir, _, file_name = f"{base_path}/{name}".rpartition("/")
                filesystem.create_dir(parent_dir)
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(body.as_buffer())
                filesystem.move(temp_path, f"{parent_dir}/{file_name}")
        return iter(())

    files_df.mapInArrow(write_batches, "name string").write.save(
        format="noop", mode="append"
    )


def write_polls(responses_df: DataFrame, root: str) -> None:
    """Append responses to `root` as JSON Lines, partitioned by region, date and hour."""
    partition_columns = ("region", "date", "hour")
    documents_df = responses_df.withColumnsRenamed(
        {"poll_date": "date", "poll_hour": "hour"}
    )
    writer = documents_df.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    )
    writer.json(root, mode="append", **MICROSECOND_TIMESTAMP_OPTIONS)


def read_exports(
    spark: SparkSession, root: str, regions: Sequence[str] | None = None
) -> DataFrame:
    """Read the CSV exports under `root` into the `raw_statistics` schema.

    Also adds the source file's `object_key` and `malformed_record`, which holds the raw text of
    records with the wrong field count and is otherwise null. Each task loads one whole file at a time.
    """
    return with_record_id(_load_exports(spark.read, Folder(spark, root), regions))


def stream_exports(
    spark: SparkSession, root: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream `read_exports`. Streams cannot assign `record_id`, so each micro-batch must add it."""
    return _load_exports(
        create_stream_reader(spark, bytes_per_batch), Folder(spark, root), None
    )


def with_record_id(df: DataFrame) -> DataFrame:
    """Add a `record_id` that increases within each file. Rows must still be in file order."""
    return df.withColumn("record_id", monotonically_increasing_id())


def read_polls(
    spark: SparkSession, root: str, regions: Sequence[str] | None = None
) -> DataFrame:
    """Read the chart responses under `root` into the `raw_responses` schema, keeping corrupt records.

    A file containing a single JSON object, pretty-printed or not, is one response; other files are
    read as JSON Lines. Missing IDs and timestamps are derived from ingestion and file metadata.
    A non-blank line that is not a JSON object yields a row with `damaged_text` and no items.
    Non-object array elements become null in `items`, with their raw text kept in `skipped_items`.
    Every row records its source file in `object_key`.
    """
    return _load_polls(lambda: spark.read, Folder(spark, root), regions)


def stream_polls(
    spark: SparkSession, root: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read chart responses as a stream. See `read_polls`."""
    return _load_polls(
        lambda: create_stream_reader(spark, bytes_per_batch), Folder(spark, root), None
    )


def read_category_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the category lists under `root`, one document per file, into the `category_files` schema.

    `arrived_at` is the fetch time recorded at ingestion, falling back to the file modification time.
    """
    reader = spark.read.format("text").option("wholetext", "true")
    fetched_at = extract_appended_field(
        "value", "ingest_meta", record(fetched_at=STRING)
    )["fetched_at"]
    return _scan(reader, Folder(spark, root), None, lit(True)).select(
        xxhash64("object_key", "modified_at").alias("file_id"),
        url_encode("object_key").alias("object_key"),
        coalesce(read_instant(fetched_at), "modified_at").alias("arrived_at"),
        col("value").alias("body"),
    )


def _load_exports(
    reader: _Reader, root: Folder, regions: Sequence[str] | None
) -> DataFrame:
    reader = reader.format("text").option("wholetext", "true")
    files_df = _scan(reader, root, regions, ~_file_path().rlike(_POLL_FILE_PATTERN))
    records_df = files_df.withColumn("record", explode(csv_text.split_records("value")))
    records_df = records_df.withColumn(
        "fields", with_pushdown_barrier(csv_text.split_fields("record"))
    )
    columns = list(enumerate(schemas.FLAT_COLUMNS))
    return records_df.select(
        "object_key",
        "region",
        *(
            csv_text.unquote_field(get("fields", index)).alias(name)
            for index, name in columns
        ),
        col("modified_at").alias("arrived_at"),
        when(size("fields") != len(columns), col("record")).alias("malformed_record"),
    )


def _load_poll_bodies(
    reader_factory: Callable[[], _Reader], root: Folder, regions: Sequence[str] | None
) -> DataFrame:
    """Return one `body` row per single-object JSON file and per non-blank line of other poll files."""
    is_poll = _file_path().rlike(_POLL_FILE_PATTERN)
    is_part_file = _file_path().rlike(_SPARK_PART_FILE_PATTERN)
    line_reader = reader_factory().format("text").option("lineSep", "\n")
    file_reader = reader_factory().format("text").option("wholetext", "true")
    lines_df = _scan(
        line_reader, root, regions, is_poll & is_part_file
    ).withColumnRenamed("value", "body")
    files_df = with_parsed_document(
        _scan(file_reader, root, regions, is_poll & ~is_part_file), record(), "value"
    )
    bodies = when(isnull("document"), split("value", "\n")).otherwise(array("value"))
    bodies = (
        files_df.withColumn("body", explode(bodies))
        .select(*lines_df.columns)
        .union(lines_df)
    )
    return bodies.filter(col("body").rlike(r"\S"))


def _load_polls(
    reader_factory: Callable[[], _Reader], root: Folder, regions: Sequence[str] | None
) -> DataFrame:
    skipped_items = F.filter(
        "document.items", lambda _, index: isnull(get("objects", index))
    )
    documents_df = with_parsed_items(
        _load_poll_bodies(reader_factory, root, regions), _ENVELOPE_SCHEMA
    ).withColumns(
        {
            **{name: col("document")[name] for name in _ENVELOPE_SCHEMA.names},
            "skipped_items": skipped_items,
            "damaged_text": when(isnull("document"), col("body")),
        }
    )
    items = transform(
        "objects", lambda item_json: from_json(item_json, schemas.CHART_ITEM)
    )
    documents_df = documents_df.withColumn("items", with_pushdown_barrier(items))
    file_name = col("file_name")
    run_at = read_instant(col("ingest_meta.ingestion_timestamp"))
    run_id = coalesce("ingest_meta.ingestion_id", file_name)
    return documents_df.withColumns(
        {
            "response_id": coalesce("response_id", xxhash64("region", run_id)),
            "poll_date": paths.extract_decoded_partition_value(file_name, "date"),
            "poll_hour": paths.extract_decoded_partition_value(file_name, "hour"),
            "polled_at": coalesce("polled_at", run_at, "modified_at"),
            "arrived_at": coalesce("arrived_at", "modified_at"),
        }
    ).select(
        *schemas.RAW_RESPONSES.names, "object_key", "damaged_text", "skipped_items"
    )


def _file_path() -> Column:
    return col("_metadata.file_path")


def _scan(
    reader: _Reader, root: Folder, regions: Sequence[str] | None, file_filter: Column
) -> DataFrame:
    """Read files matching `file_filter` and `regions`, adding path and modification time columns.

    Path predicates are pushed down to the file listing, so other files are never opened.
    """
    root_pattern = rf"\A[^:/]+:(//[^/]*)?(/[^/]+){{{root.depth()}}}/"
    file_name = paths.decode_path(regexp_replace(_file_path(), root_pattern, ""))
    region = coalesce(
        paths.extract_decoded_partition_value(file_name, "region"),
        lit(paths.UNKNOWN_REGION),
    )
    input_paths = []
    if regions is not None:
        file_filter &= region.isin(*regions)
        input_paths = [
            path
            for path in root.matching("[^._]*")
            if _may_contain_regions(path, regions)
        ]
    df = reader.option("recursiveFileLookup", "true").load(input_paths or root.location)
    return df.filter(file_filter).select(
        "*",
        file_name.alias("file_name"),
        paths.key_for(file_name).alias("object_key"),
        region.alias("region"),
        col("_metadata.file_modification_time").alias("modified_at"),
    )


def _may_contain_regions(path: str, regions: Sequence[str]) -> bool:
    name, _, value = path.rpartition("/")[2].partition("=")
    return name != "region" or value in regions
