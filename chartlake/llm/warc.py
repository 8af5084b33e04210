"""Read and write WARC archives of web pages, deduplicating payloads with revisit records.

Each task writes its own files, one gzip member per record, and returns a *sorted run* per file: its
captures ordered by URL key and time. `capture_index.merge_runs` merges the runs into one index.

Revisits are written from a table without payloads, so a payload with any number of duplicates is
shuffled only once per task that holds it.
"""

import base64
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    sha1,
    struct,
    to_json,
    unhex,
    unix_micros,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chartlake.llm import warc_records as records
from chartlake.llm.arrays import SLICE_BYTES, slice_by_text_size
from chartlake.llm.capture_index import CAPTURE_ORDER
from chartlake.llm.documents import text_or_empty
from chartlake.operators.dedup import first_per_key
from chartlake.operators.joins import split_by_key_bitmap
from chartlake.sources.filesystem import Folder
from chartlake.sources.scratch import Workspace, materialize

UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_CAPTURE_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("captured_at", pa.timestamp("us", "UTC")),
    ("record_id", pa.string()),
    ("record_type", pa.string()),
    ("payload_digest", pa.string()),
    ("file", pa.string()),
]
_INDEX_ENTRY_SCHEMA = pa.schema(
    [
        *_CAPTURE_FIELDS,
        ("url_key", pa.string()),
        ("offset", "int64"),
        ("length", "int64"),
    ]
)
_RUN_SCHEMA = _INDEX_ENTRY_SCHEMA.append(pa.field("run_position", pa.int64()))
_READ_SCHEMA = pa.schema(
    [*_CAPTURE_FIELDS, ("refers_to", pa.string()), ("payload", pa.binary())]
)
# Among captures with the same payload, the largest by these columns becomes the response record.
_ORIGINAL_ORDER = ("page_id", "record_id")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Runs are sorted in memory, so roll over to a new file after this many records, regardless of size.
_FILE_RECORDS = 50_000


def write_archives(
    pages: DataFrame, folder: str, file_bytes: int = 128 * 2**20
) -> DataFrame:
    """Add new archives of about `file_bytes` to a shared folder, and return their sorted runs.

    `pages` has `page_id`, `url`, `html` and optionally `captured_at`. Among pages with the same
    payload, the one with the largest id gets a response record and the rest get revisit records.
    Null html defaults to an empty payload, a null URL to `about:blank` and a missing time to
    `UNKNOWN_TIME`. Null ids sort lowest. Every row gets a record, and duplicate rows produce at
    most one response.

    A file appears only when it is complete, and a retried task rewrites the same files.
    """
    target = Folder(pages.sparkSession, folder)
    target.create()
    captures = _build_captures(pages)
    with Workspace() as scratch:
        # `ticket` is a persisted row id that distinguishes duplicate rows.
        with_row_ids = captures.drop("payload").withColumn(
            "ticket", monotonically_increasing_id()
        )
        headers = scratch.store(with_row_ids)
        originals = scratch.store(_find_originals(headers))
        records_df = _responses(captures, originals).unionByName(
            _build_revisits(headers, originals), allowMissingColumns=True
        )
        write_partition = partial(
            _write_files, f"{target.uri()}/{uuid.uuid4().hex}", file_bytes
        )
        return materialize(
            records_df.mapInArrow(write_partition, from_arrow_schema(_RUN_SCHEMA))
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per response or revisit record from a folder's `.warc` and `.warc.gz` files.

    A response has its `payload` and the digest computed from it. A revisit has a null payload, the
    digest declared in its header, and the `record_id` of its response in `refers_to`. Files are
    streamed, so they may be of any size. A corrupt file fails the job.
    """
    reader = spark.read.option("pathGlobFilter", "*.{warc,warc.gz}").format(
        "binaryFile"
    )
    files = reader.option("recursiveFileLookup", True).load(folder)
    files = files.select(col("_metadata.file_path").alias("file"))
    return files.mapInArrow(_read_files, from_arrow_schema(_READ_SCHEMA))


def fetch_captures(entries: DataFrame) -> DataFrame:
    """Read only the record at each entry's `file`, `offset` and `length`; see `read_archives`."""
    locations = entries.select("file", "offset", "length").repartitionByRange(
        "file", "offset"
    )
    locations = locations.sortWithinPartitions("file", "offset")
    return locations.mapInArrow(_read_at_offsets, from_arrow_schema(_READ_SCHEMA))


def _build_captures(pages: DataFrame) -> DataFrame:
    captured_at = col("captured_at") if "captured_at" in pages.columns else lit(None)
    captures = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce(captured_at.try_cast("timestamp"), lit(UNKNOWN_TIME)).alias(
            "captured_at"
        ),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    record_key = struct(
        "page_id", "url", unix_micros("captured_at"), xxhash64("payload")
    )
    record_key = record_key.cast(
        "struct<page long, url string, time long, payload long>"
    )
    return captures.select(
        "*",
        md5(to_json(record_key)).alias("record_id"),
        unhex(sha1("payload")).alias("digest"),
        length("payload").alias("size"),
    )


def _find_originals(headers: DataFrame) -> DataFrame:
    """Return each duplicated payload's `digest` and the `original` capture that revisits refer to."""
    original = F.max(struct(*_ORIGINAL_ORDER, "ticket", "url", "captured_at")).alias(
        "original"
    )
    groups = headers.groupBy("digest").agg(original, count("*").alias("copies"))
    return groups.where(col("copies") > 1).drop("copies")


def _responses(captures: DataFrame, originals: DataFrame) -> DataFrame:
    """Deduplicate captures by payload, in an order that is deterministic across task retries."""
    candidates, unique = split_by_key_bitmap(captures, originals, "digest")
    deduplicated = first_per_key(
        candidates, ["digest"], [desc_nulls_last(name) for name in _ORIGINAL_ORDER]
    )
    return deduplicated.sortWithinPartitions("digest").union(unique)


def _build_revisits(headers: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the non-original captures, each with a unique record id and an empty payload."""
    duplicates = headers.join(originals, "digest").where(
        col("ticket") != col("original.ticket")
    )
    overrides = {"record_id": md5(concat("record_id", "ticket")), "payload": lit(b"")}
    return (
        duplicates.withColumns(overrides).sortWithinPartitions("ticket").drop("ticket")
    )


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return pyarrow.fs.LocalFileSystem(), unquote(parts.path)
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_files(
    prefix: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_text_size(batch["payload"])
    )
    captures = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for file_index, first in enumerate(captures):
        file = (
            f"{prefix}-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.gz"
        )
        entries = list(_write_file(file, chain([first], captures), file_bytes))
        sort_keys = [(name, "ascending") for name in CAPTURE_ORDER]
        run = pa.Table.from_pylist(entries, _INDEX_ENTRY_SCHEMA).sort_by(
            sort_keys, null_placement="at_start"
        )
        yield from run.append_column(
            "run_position", pa.array(range(len(run)))
        ).to_batches()


def _write_file(file: str, captures: Iterable[dict], file_bytes: int) -> Iterator[dict]:
    """Write captures until the file is full, yielding an index entry for each."""
    fs, path = _resolve_uri(file)
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(temp_path, buffer_size=SLICE_BYTES) as stream:
        offset = stream.write(
            zlib.compress(_build_warcinfo_record(file), wbits=_GZIP_WBITS)
        )
        for capture in islice(captures, _FILE_RECORDS):
            fields, block = _build_capture_record(capture)
            member = zlib.compress(
                records.format_record(fields, block), wbits=_GZIP_WBITS
            )
            yield {
                "page_id": capture["page_id"],
                "url": fields["WARC-Target-URI"],
                "url_key": records.url_key(fields["WARC-Target-URI"]),
                "captured_at": capture["captured_at"],
                "record_id": fields["WARC-Record-ID"],
                "record_type": fields["WARC-Type"],
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                "file": file,
                "offset": offset,
                "length": len(member),
            }
            offset += stream.write(member)
            if offset >= file_bytes:
                break
    fs.move(temp_path, path)


def _build_warcinfo_record(file: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid3(uuid.NAMESPACE_URL, file).urn}>",
        "WARC-Date": _format_warc_date(UNKNOWN_TIME),
        "WARC-Filename": file.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return records.format_record(
        fields, b"software: chartlake\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(capture: dict) -> tuple[dict, bytes]:
    original = capture["original"]
    http_header = records.build_http_header(capture["size"])
    fields = {
        "WARC-Type": records.RESPONSE,
        "WARC-Record-ID": _format_urn(capture["record_id"]),
        "WARC-Date": _format_warc_date(capture["captured_at"]),
        "WARC-Target-URI": records.target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['digest']).decode()}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return fields, http_header + capture["payload"]
    fields |= {
        "WARC-Type": records.REVISIT,
        "WARC-Profile": records.REVISIT_PROFILE,
        "WARC-Refers-To": _format_urn(original["record_id"]),
        "WARC-Refers-To-Target-URI": records.target_uri(original["url"]),
        "WARC-Refers-To-Date": _format_warc_date(original["captured_at"]),
    }
    return fields, http_header


def _format_urn(md5_hex: str) -> str:
    return f"<{uuid.UUID(md5_hex, version=3).urn}>"


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        fs, path = _resolve_uri(file)
        with io.BufferedReader(fs.open_input_stream(path), SLICE_BYTES) as stream:
            yield from _to_record_batches(file, records.parse_records(stream))


def _read_at_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_file = pa.table(batch).group_by("file", use_threads=False)
        for locations in by_file.aggregate(
            [("offset", "list"), ("length", "list")]
        ).to_pylist():
            fs, path = _resolve_uri(locations["file"])
            with fs.open_input_file(path) as stream:
                members = map(
                    stream.read_at, locations["length_list"], locations["offset_list"]
                )
                buffers = (
                    io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
                    for member in members
                )
                parsed_records = chain.from_iterable(
                    map(records.parse_records, buffers)
                )
                yield from _to_record_batches(locations["file"], parsed_records)


def _to_record_batches(
    file: str, parsed_records: Iterable[records.Record]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in parsed_records:
        if record.fields.get("warc-type") in (records.RESPONSE, records.REVISIT):
            rows.append(_record_to_row(file, record))
            batch_bytes += len(record.block) + 1
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)


def _record_to_row(file: str, record: records.Record) -> dict:
    get_field = record.fields.get
    payload = record.payload if get_field("warc-type") == records.RESPONSE else None
    header_digest = get_field("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "page_id": int(get_field("page-id")) if get_field("page-id") else None,
        "url": get_field("warc-target-uri"),
        "captured_at": (
            datetime.fromisoformat(get_field("warc-date"))
            if get_field("warc-date")
            else None
        ),
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "payload_digest": (
            header_digest if payload is None else records.base32_sha1(payload)
        ),
        "file": file,
        "refers_to": get_field("warc-refers-to"),
        "payload": payload,
    }
