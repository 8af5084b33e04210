"""Tests for Silver category loads and category name lookups. Malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql.functions import spark_partition_id

from chartlake.jobs import categories
from chartlake.jobs.run import Run
from chartlake.plans import flattening
from chartlake.plans.categories import (
    build_category_lookup,
    summarize_file_outcomes,
    with_category_name,
)
from chartlake.schemas import STRING, record
from chartlake.sources.dataset import create_local_dataframe
from tests.files import get_data_file_mtimes
from tests.rows import at, category_files, make_category_json, stored, values


def test_valid_file_overwrites_region_and_failures_are_recorded(spark, lake):
    files_df = category_files(
        spark,
        {"body": make_category_json(("9", "Gone"))},
        {
            "body": make_category_json(
                ("1", "Old"), (None, "a"), ("1", "New"), (None, "b")
            )
        },
        {"body": '{"items": [', "arrived_at": at(1)},
        {"body": '{"items": []}', "arrived_at": at(2)},
        {"body": '{"id": 5}', "object_key": "lists/no+region.json"},
    )
    table = categories.load_categories(files_df, lake, Run("lists", at(3)))
    assert values(table.read(), "region", "id", "snippet_title", "_source_file") == [
        ("unknown", "5", None, "lists/no region.json"),
        ("us", None, "b", "lists/region=us/list.json"),
        ("us", "1", "New", "lists/region=us/list.json"),
    ]
    assert set(values(table.read(), "_ingestion_timestamp")) == {
        "2024-04-20T03:00:00.000000+00:00"
    }
    assert values(lake.table(categories.FILE_ALERTS).read(), "file_id", "error") == [
        (2, "The body is missing or is not a JSON object."),
        (3, "The list of items is empty."),
    ]


def test_late_and_duplicate_files_do_not_rewrite_table(spark, lake):
    latest_file = {"file_id": 5, "arrived_at": at(5)}
    table = categories.load_categories(
        category_files(spark, latest_file), lake, Run("first")
    )
    mtimes_before = get_data_file_mtimes(table)
    stale_file = {
        "file_id": 6,
        "arrived_at": at(4),
        "body": make_category_json(("1", "Late")),
    }
    categories.load_categories(
        category_files(spark, latest_file, stale_file), lake, Run("second")
    )
    assert get_data_file_mtimes(table) == mtimes_before


def test_schema_evolution_leaves_new_columns_null_in_existing_rows(spark, lake):
    old_entry = {"id": "1", "snippet": {"title": "Music"}}
    new_entry = {
        "id": 2,
        "snippet": {"Title": "é", "a": {"b.c": [1, "x"], "d": False, "e": None}},
    }
    for load_index, entry in enumerate([old_entry, new_entry, new_entry]):
        files_df = category_files(spark, {"body": json.dumps({"items": [entry, "{}"]})})
        categories.append_flattened(files_df, lake, min(load_index, 1))
    internal_columns = ("_file_id", "_arrived_at", "_load", "_further_fields")
    flattened_df = categories.read_flattened(lake).drop(*internal_columns).orderBy("id")
    non_null_values = [
        [value for value in row if value is not None] for row in flattened_df.collect()
    ]
    assert list(map(sorted, non_null_values)) == [
        ["1", "Music"],
        ["2", '[1,"x"]', "false", "é"],
    ]
    fields = {column.metadata["field"] for column in flattened_df.schema}
    assert fields == {
        "id",
        "snippet_title",
        "snippet_Title",
        "snippet_a_b.c",
        "snippet_a_d",
    }


def test_preserves_numeric_literals_and_does_not_parse_string_items(spark, lake):
    body = r"""{"items": [{"id": 1.50, "etag": "at 2.50]"}, {"id": 1.5}, {"id": -0}, {"id": 1E3},
        {"id": 10}, "{\"id\": \"inside\"}"]}"""
    files_df = category_files(
        spark, {"body": body}, {"body": '{"id": 01.5}'}, {"body": "{1.5: 1}"}
    )
    outcomes = values(
        summarize_file_outcomes(files_df), "file_id", "status", "row_count"
    )
    assert outcomes == [(0, "processed", 6), (1, "unreadable", 0), (2, "unreadable", 0)]
    table = categories.load_categories(files_df, lake, Run("lists"))
    etags_by_id = dict(values(table.read(), "id", "etag"))
    assert etags_by_id == dict.fromkeys([None, "-0", "1.5", "10", "1E3"]) | {
        "1.50": "at 2.50]"
    }


def test_load_categories_evolves_catalog_table_schema(spark, lake):
    def load_and_register(file_id: int, region: str, body: str):
        notification = {
            "file_id": file_id,
            "object_key": f"region={region}/list",
            "body": body,
        }
        table = categories.load_categories(
            category_files(spark, notification), lake, Run("lists")
        )
        table.register()
        return table

    table = load_and_register(
        1, "gb", '{"id": "1", "snippet": {"title": "Music", "rank": 2.50}}'
    )
    gb_mtimes = get_data_file_mtimes(table)
    load_and_register(2, "us", '{"id": "2", "gone": true}')
    load_and_register(
        3,
        "us",
        '{"region": "x", "file_id": 7, "a_b": 1, "a": {"b": [1e2, {"c.d": "é"}]}}',
    )
    catalog_df = spark.table(table.catalog_name)
    assert values(catalog_df, "region", "snippet_rank", "gone", "a_b", "file_id~1") == [
        ("gb", "2.50", None, None, None),
        ("us", None, None, '[1e2,{"c.d":"é"}]', "7"),
    ]
    assert get_data_file_mtimes(table, "region=gb") == gb_mtimes


def test_deeply_nested_or_wide_files_do_not_fail_the_load(spark, lake, monkeypatch):
    def make_nested_file(depth: int) -> dict:
        return {"body": '{"a":' * depth + "[[1]]" + "}" * depth}

    monkeypatch.setattr(flattening, "MAX_COLUMNS", 3)
    wide_file = {
        "body": json.dumps({f"field.{index}": index for index in range(12_000)})
    }
    files_df = category_files(
        spark, make_nested_file(990), make_nested_file(1100), wide_file, {}, {}
    )
    categories.append_flattened(files_df, lake, 1)
    flattened_df = categories.read_flattened(lake)
    profile = dict(
        values(flattening.profile_columns(flattened_df), "column_name", "entries")
    )
    assert len(profile) == 12_003
    assert (profile["_".join("a" * 990)], profile["field.11999"], profile["id"]) == (
        1,
        1,
        2,
    )
    assert {"id", "snippet_title"} < set(flattened_df.columns)
    assert values(lake.table(categories.FILE_ALERTS).read(), "file_id") == [1]


@pytest.mark.parametrize(
    "spelling",
    ["title AS snippet_title", "title AS `snippet.title`", "struct(title) AS snippet"],
)
def test_category_lookup_supports_title_column_variants(spark, spelling):
    entries = [("01", "b"), ("1", "B"), ("2", None), ("x", "Never"), (None, "Never")]
    rows = [{"id": category_id, "title": title} for category_id, title in entries]
    categories_df = create_local_dataframe(
        spark, record(id=STRING, title=STRING), rows
    ).selectExpr("id", spelling)
    videos_df = stored(spark, {}, {}, {"category_id": 2}, {"category_id": None})
    enriched_df = with_category_name(videos_df, build_category_lookup(categories_df))
    actual = values(enriched_df, "category_id", "category_name")
    assert actual == [(None, "Unknown"), (1, "B"), (1, "B"), (2, "Unknown")]


def test_missing_titles_default_to_unknown_and_log_warning(spark, caplog):
    for categories_df in (None, spark.range(3)):
        enriched_df = with_category_name(
            stored(spark, {}), build_category_lookup(categories_df)
        )
        assert values(enriched_df, "category_name") == ["Unknown"]
    assert caplog.text.count("No usable category table") == 2


def test_parsing_uses_all_cores_even_for_small_shuffles(spark):
    num_cores = spark.sparkContext.defaultParallelism
    outcomes_df = summarize_file_outcomes(category_files(spark, *[{}] * 4 * num_cores))
    actual = outcomes_df.select(spark_partition_id(), "row_count").collect()
    assert sorted(map(tuple, actual)) == [
        (partition, 1) for partition in range(num_cores) for _ in range(4)
    ]
