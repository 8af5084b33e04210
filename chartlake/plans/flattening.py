"""Flatten category entries whose schema is not known in advance."""

import json
import sys
from collections.abc import Collection, Iterator
from itertools import chain, count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    create_map,
    desc,
    explode,
    isnotnull,
    lit,
    map_concat,
    map_filter,
    map_keys,
    size,
    when,
)
from pyspark.sql.types import MapType, StructType

from chartlake.functions.documents import with_parsed_document
from chartlake.functions.ratios import percent
from chartlake.operators.dedup import drop_exact_duplicates
from chartlake.schemas import STRING, record
from chartlake.sources.catalog import quoted

# Lineage columns that the job adds to every entry.
LINEAGE_COLUMNS = ("_file_id", "_arrived_at")
# Exceeding this limit indicates that data values are used as field names, which would grow the
# schema without bound. The least frequent fields are then stored in a single overflow map column.
MAX_COLUMNS = 1_000
OVERFLOW_SCHEMA = record(_further_fields=MapType(STRING, STRING))

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _JsonObject(list):
    """A JSON object stored as a list of key-value pairs, preserving duplicate keys."""


class _RawJson(str):
    """JSON text that is serialized verbatim, such as a numeric literal."""


def extract_entry_fields(files: DataFrame) -> DataFrame:
    """Return one row per entry of each parseable file, with its `flatten_entries` map as `fields`.

    Entries that are not JSON objects are dropped.
    """
    documents = with_parsed_document(drop_exact_duplicates(files, "file_id"), record())
    entries = documents.filter(isnotnull("document")).select(
        col("file_id").alias("_file_id"),
        col("arrived_at").alias("_arrived_at"),
        explode(flatten_entries(col("body"))).alias("fields"),
    )
    return entries.filter(isnotnull("fields"))


def flatten_entries(
    body: Column, known_paths: Collection[tuple[str, ...]] = ()
) -> Column:
    """Flatten each entry of a JSON document to a map of non-null leaves, or null for non-objects.

    Keys are leaf paths joined with `_`; leaves at `known_paths` are skipped. Values are converted
    to strings (arrays to compact JSON) so that a type change in a field cannot break the table.
    This uses a Python UDF because no Spark expression can traverse arbitrarily deep nesting.
    """

    def flatten(bodies: pa.Array) -> pa.Array:
        flattened = [
            [
                (
                    dict(_iter_leaves(entry, known_paths))
                    if isinstance(entry, _JsonObject)
                    else None
                )
                for entry in entries
            ]
            for entries in map(_entries, bodies.to_pylist())
        ]
        return pa.array(flattened, pa.list_(pa.map_(pa.string(), pa.string())))

    return arrow_udf(flatten, "array<map<string, string>>")(body)


def _entries(body: str) -> list:
    lossless_options = {
        "object_pairs_hook": _JsonObject,
        "parse_int": _RawJson,
        "parse_float": _RawJson,
    }
    document = json.loads(body, **lossless_options)
    items = dict(document).get("items")
    return items if type(items) is list else [document]


def _iter_leaves(
    entry: _JsonObject, known_paths: Collection[tuple[str, ...]]
) -> Iterator[tuple[bytes, bytes]]:
    stack = [((), entry)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, _JsonObject):
            stack += [((*path, name), child) for name, child in reversed(value)]
        elif value is not None and path not in known_paths:
            text = value if isinstance(value, str) else "".join(_compact_json(value))
            yield "_".join(path).encode(errors="replace"), text.encode(errors="replace")


def _compact_json(value: object) -> Iterator[str]:
    stack = [value]
    while stack:
        value = stack.pop()
        if not isinstance(value, list):
            yield (
                value
                if isinstance(value, _RawJson)
                else json.dumps(value, ensure_ascii=False)
            )
            continue
        is_object = isinstance(value, _JsonObject)
        opening, closing, comma, colon = map(_RawJson, "{},:" if is_object else "[],:")
        member_tokens = [
            (comma, item[0], colon, item[1]) if is_object else (comma, item)
            for item in value
        ]
        stack += reversed(
            [opening, *list(chain.from_iterable(member_tokens))[1:], closing]
        )


def pivot_fields(entries: DataFrame, stored: StructType) -> DataFrame:
    """Replace the `fields` map with one column per key. Scans `entries` twice.

    Spark column names are case-insensitive, so a field gets a suffix if its name collides with
    another column here or in the target schema `stored`. The original name is kept as metadata.
    """
    base_columns = entries.drop("fields").columns
    field_to_column = _map_fields_to_columns(stored)
    used_names = {
        name.lower() for name in (*base_columns, *OVERFLOW_SCHEMA.names, *stored.names)
    }
    field_counts = (
        entries.select(explode(map_keys("fields")).alias("field"))
        .groupBy("field")
        .count()
    )
    new_fields = field_counts.filter(~col("field").isin(list(field_to_column))).orderBy(
        desc("count"), "field"
    )
    for field, _ in sorted(new_fields.take(max(MAX_COLUMNS - len(field_to_column), 0))):
        candidate_names = chain(
            [field] if field else [], (f"{field}~{suffix}" for suffix in count(1))
        )
        field_to_column[field] = next(
            name for name in candidate_names if name.lower() not in used_names
        )
        used_names.add(field_to_column[field].lower())
    values = col("fields")
    field_columns = [
        values[field].alias(name, metadata={"field": field})
        for field, name in field_to_column.items()
    ]
    overflow = map_filter(values, lambda field, _: ~field.isin(list(field_to_column)))
    return entries.select(
        *base_columns,
        *field_columns,
        when(size(overflow) > 0, overflow).alias(*OVERFLOW_SCHEMA.names),
    )


def _map_fields_to_columns(wide_schema: StructType) -> dict[str, str]:
    """Map each original field name to its column name in a pivoted table."""
    return {
        column.metadata["field"]: column.name
        for column in wide_schema
        if "field" in column.metadata
    }


def unpivot_fields(wide_schema: StructType) -> Column:
    """Rebuild the `fields` map from the columns created by `pivot_fields`."""
    columns = _map_fields_to_columns(wide_schema).items()
    field_map = create_map(
        *(expr for field, name in columns for expr in (lit(field), quoted(name)))
    )
    maps = (field_map, coalesce(*OVERFLOW_SCHEMA.names, create_map()))
    merged_map = map_concat(*(map_col.cast("map<string, string>") for map_col in maps))
    return map_filter(merged_map, lambda _, value: value.isNotNull())


def profile_columns(wide_df: DataFrame) -> DataFrame:
    """Profile each field of a pivoted table: entry and file counts, fill rate, first and last seen."""
    field_name = explode(map_keys(unpivot_fields(wide_df.schema))).alias("column_name")
    profile = (
        wide_df.select(*LINEAGE_COLUMNS, field_name)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("entries"),
            count_distinct("_file_id").alias("files"),
            F.min("_arrived_at").alias("first_seen"),
            F.max("_arrived_at").alias("last_seen"),
        )
    )
    return profile.withColumn(
        "fill_pct", percent("entries", wide_df.agg(F.count("*")).scalar())
    )
