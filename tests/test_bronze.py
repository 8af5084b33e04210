"""Tests for landing API responses and reading Bronze files. Malformed inputs are synthetic."""

import json

import pytest

from chartlake.jobs import landing, polls, uploads
from chartlake.jobs.run import Run
from chartlake.plans.categories import explode_entries, parse_files
from chartlake.plans.observations import build_observations
from chartlake.plans.silver import get_accepted_rows, deduplicate_and_validate
from chartlake.schemas import CSV_UPLOADS
from chartlake.sources.bronze_files import (
    read_category_files,
    read_exports,
    read_polls,
    stream_polls,
)
from chartlake.sources.bronze_tables import to_raw_statistics, to_raw_responses
from chartlake.sources.dataset import create_local_dataframe
from chartlake.streaming.bronze import append_polls
from tests.files import HEADER, get_data_file_mtimes, export_line, write
from tests.rows import BASE_DATE, at, calls, make_category_json, item, values


def test_landed_chart_preserves_fields_and_adds_run_metadata(spark, lake):
    body = {"unknown": {"deep": [1, None, "é😀\n"]}, "items": [item("a"), item(None)]}
    table = landing.land_charts(
        calls(spark, {"body": json.dumps(body, indent=2)}), lake
    )
    (file,) = get_data_file_mtimes(table)
    assert file.parts[-4:-1] == ("region=us", "date=2024-04-20", "hour=08")
    document = json.loads(file.read_text(encoding="utf-8"))
    assert document.pop("ingest_meta") == {
        "ingestion_id": "20240420_080000",
        "region": "us",
        "ingestion_timestamp": "2024-04-20T08:00:00.000000+00:00",
        "video_count": 2,
        "source": "chart_api",
        "fetched_at": "2024-04-20T08:00:00.000000+00:00",
        "fetch_id": 0,
    }
    assert document == body


def test_landing_preserves_other_runs_in_same_hour_partition(spark, lake):
    first_df = calls(spark, {})
    second_df = calls(spark, {"run_at": at(8.5), "fetch_id": 1})
    for calls_df in (first_df, second_df, first_df):
        landing.land_charts(calls_df, lake)
    ingestion_ids = values(landing.read_landed_charts(lake), "ingestion_id")
    assert ingestion_ids == ["20240420_080000", "20240420_083000"]


def test_only_newer_valid_response_overwrites_category_list(spark, lake):
    def land_categories(hour: int, body: str, **overrides):
        call = {
            "kind": "categories",
            "run_at": at(hour),
            "fetched_at": at(hour),
            "body": body,
        }
        return landing.land_category_lists(calls(spark, call | overrides), lake)

    table = land_categories(1, '{"etag": "other"}', region="gb")
    gb_mtimes = get_data_file_mtimes(table)
    land_categories(6, '{"etag": "morning"}')
    land_categories(12, '{"etag": "noon"}')
    land_categories(3, '{"etag": "late"}')
    land_categories(18, '{"etag": "cut off')
    actual = values(landing.read_landed_category_lists(lake), "region", "etag")
    assert actual == [("gb", "other"), ("us", "noon")]
    assert get_data_file_mtimes(table, "region=gb") == gb_mtimes


def test_run_with_failures_writes_alert_with_errors(spark, lake):
    calls_df = calls(
        spark,
        {"region": "ca", "error_text": "timed out"},
        {"region": "fr"},
        {"region": "gb"},
        {"region": "gb", "kind": "categories", "body": "<html>"},
        {"run_at": at(14)},
        {"run_at": at(14), "kind": "categories"},
    )
    report_df = landing.write_run_report(calls_df, lake, Run("ingestion"))
    assert values(report_df, "run_at", "succeeded", "alert") == [
        (at(8), 0, True),
        (at(14), 1, False),
    ]
    (alert,) = lake.table(landing.RUN_ALERTS).read().collect()
    assert alert.failures == [
        ("ca", "trending", "timed out"),
        ("fr", "categories", "No call was logged."),
        ("gb", "categories", "The body is not a JSON object."),
    ]


def test_writes_latest_upload_per_object_key(spark, tmp_path):
    inputs = [
        ("region=us/a b.csv", 2, "new é"),
        ("region=us/a b.csv", 1, "old"),
        ("../up", 1, ""),
    ]
    rows = [
        {
            "upload_id": upload_id,
            "object_key": key,
            "uploaded_at": at(hour),
            "body": body,
        }
        for upload_id, (key, hour, body) in enumerate(inputs)
    ]
    uploads.write_upload_files(
        create_local_dataframe(spark, CSV_UPLOADS, rows), str(tmp_path / "root")
    )
    files = {file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()}
    assert files == {
        tmp_path / "root/region=us/a b.csv": "new é".encode(),
        tmp_path / "root/%2E./up%.csv": b"",
    }


def test_quarantines_malformed_records_and_loads_valid_ones(lake, tmp_path):
    lines = [
        export_line("a", '"one, ""two""\nback\\"'),
        "too,few",
        "",
        export_line("b", "x,extra"),
    ]
    text = "\ufeff" + "\r\n".join([HEADER, *lines, export_line("c", '""')])
    write(tmp_path, "files/region=CA/export.csv", text)
    write(tmp_path, "files/region=us/header_only.csv", HEADER)
    bronze = uploads.load_exports(str(tmp_path / "files"), lake, Run("exports"))
    loaded = values(bronze.read(), "region", "video_id", "description")
    assert loaded == [("CA", "a", 'one, "two"\nback\\'), ("CA", "c", None)]
    malformed = values(
        lake.table(uploads.MALFORMED_RECORDS).read(), "object_key", "malformed_record"
    )
    assert [(key, record.strip()) for key, record in malformed] == [
        ("region=CA/export.csv", export_line("b", "x,extra")),
        ("region=CA/export.csv", "too,few"),
    ]


def test_loads_csv_edge_cases_and_reports_every_upload_outcome(spark, lake, tmp_path):
    quoted_cr = export_line("b", '"ends in\r"')
    embedded_quote = export_line("c", '12" single')
    too_many_columns = ",".join("x" * 21_001)
    long_field = '"' + 'a ""\r\n' * 50_000 + '"'
    inputs = [
        ("blank_first.csv", f"\ufeff\r\n\n{HEADER}\r\n{export_line('a', ' x ')}\r\n"),
        ("return.csv", f"{HEADER}\n{quoted_cr}\n{quoted_cr}\r\n{quoted_cr}"),
        ("wide.csv", f"{HEADER}\n{too_many_columns}\n{embedded_quote}"),
        ("region=us/a", f"{HEADER}\n{export_line('old')}"),
        ("region=us/a", f"{HEADER}\n{export_line('d')}"),
        ("region=us/a/b.csv", f"{HEADER}\n{export_line('e', long_field)}"),
        ("header.csv", HEADER),
        ("nothing.csv", ""),
        ("broken.csv", f"{HEADER}\ntoo,few"),
    ]
    rows = [
        {"upload_id": upload_id, "object_key": key, "uploaded_at": at(), "body": body}
        for upload_id, (key, body) in enumerate(inputs)
    ]
    uploads_df = create_local_dataframe(spark, CSV_UPLOADS, rows)
    run = Run("exports")
    uploads.write_upload_files(uploads_df, str(tmp_path / "files"))
    bronze = uploads.load_exports(str(tmp_path / "files"), lake, run)
    assert values(bronze.read(), "video_id", "description", "object_key") == [
        ("a", " x ", "blank_first.csv"),
        *[("b", "ends in\r", "return.csv")] * 3,
        ("c", '12" single', "wide.csv"),
        ("d", None, "region=us/a"),
        ("e", 'a "\r\n' * 50_000, "region=us/a/b.csv"),
    ]
    outcomes_df = uploads.summarize_upload_outcomes(uploads_df, lake, run)
    assert [
        row[1:]
        for row in values(outcomes_df, "upload_id", "status", "loaded", "malformed")
    ] == [
        *[("loaded", 1, 0), ("loaded", 3, 0), ("loaded", 1, 1), ("replaced", 0, 0)],
        *[("loaded", 1, 0), ("loaded", 1, 0), ("empty", 0, 0), ("empty", 0, 0)],
        ("malformed", 0, 1),
    ]


@pytest.mark.parametrize("as_stream", [False, True])
def test_loads_json_and_jsonl_polls_and_quarantines_bad_records(
    spark, lake, tmp_path, as_stream
):
    def make_chart(*items) -> dict:
        return {"items": list(items)}

    mixed_chart = make_chart(
        item("b"), 7, None, json.dumps(item("in a string")), {"id": "c", "snippet": 1}
    )
    files = {
        "indented": json.dumps(make_chart(item("a")), indent=2),
        "lines": f'{json.dumps(mixed_chart)}\r\n\n{{"items": [\n{{"items": [{{"id": 1.50}}]}}\n{{}}',
        "cut": json.dumps(make_chart(item("lost")))[:20],
        "blank": " \n",
    }
    for name, text in files.items():
        write(tmp_path, f"files/region=us/date=2024-04-20/hour=08/{name}.json", text)
    root = str(tmp_path / "files")
    if as_stream:
        bronze = append_polls(stream_polls(spark, root), lake)
    else:
        bronze = polls.load_polls(root, lake, Run("polls"))
        (outcome,) = polls.summarize_folder_outcomes(lake, Run("polls")).collect()
        assert outcome == ("us", "2024-04-20", "08", 4, 2, 4, 3, 4, 200)
    ids = values(bronze.read().select("items.id"), "id")
    assert ids == [None, ["1.50"], ["a"], ["b", None, None, None, "c"]]
    quarantined_df = lake.table(polls.UNREADABLE_POLLS).read()
    actual = values(quarantined_df, "object_key", "reason", "text")
    assert [(key.rpartition("/")[2], *rest) for key, *rest in actual] == [
        ("cut.json", "damaged_text", files["cut"]),
        ("lines.json", "damaged_text", '{"items": ['),
        ("lines.json", "item_not_an_object", None),
        ("lines.json", "item_not_an_object", "7"),
        ("lines.json", "item_not_an_object", mixed_chart["items"][3]),
    ]


def test_record_ids_follow_file_order(spark, tmp_path):
    write(tmp_path, "export.csv", "\n".join([HEADER, *map(export_line, "zyx")]))
    records = read_exports(spark, str(tmp_path)).orderBy("record_id").collect()
    assert [(row.video_id, row.region) for row in records] == [
        (video_id, "unknown") for video_id in "zyx"
    ]


def test_region_filter_prunes_files_from_other_regions(spark, tmp_path):
    write(tmp_path, "region=us/export.csv", f"{HEADER}\n{export_line('a')}")
    write(
        tmp_path,
        "region=us/date=2024-04-20/hour=08/run.json",
        json.dumps({"items": [item()]}),
    )
    for folder in ("region=de", "older/region=US"):
        write(
            tmp_path,
            f"{folder}/export.csv.gz",
            "not compressed, so opening it would fail",
        )
    counts_df = uploads.count_folder_contents(spark, str(tmp_path), ["us", "gb"])
    actual = values(counts_df, "source", "region", "trending_date", "total_views")
    assert actual == [("flat", "us", BASE_DATE, 100), ("nested", "us", BASE_DATE, 100)]


def test_reads_multiline_polls_with_string_partition_values(spark, tmp_path):
    meta = {"ingestion_timestamp": "2024-04-20T08:00:00+00:00"}
    document = json.dumps(
        {"items": [item("a", views=7)], "ingest_meta": meta}, indent=2
    )
    write(tmp_path, "region=007/date=2024-04-20/hour=08/run.json", document)
    polls_df = read_polls(spark, str(tmp_path))
    actual = values(polls_df, "region", "poll_date", "poll_hour", "polled_at")
    assert actual == [("007", "2024-04-20", "08", at(8))]
    assert polls_df.first()["items"][0].statistics.viewCount == "7"


def test_reads_category_files_recursively(spark, tmp_path):
    write(tmp_path, "region=ca/seed list+.json", make_category_json(("1", "Music")))
    write(
        tmp_path,
        "region=us/date=2024-04-20/list.json",
        make_category_json(("2", "Sport")),
    )
    entries_df = explode_entries(parse_files(read_category_files(spark, str(tmp_path))))
    assert values(entries_df, "region", "snippet_title", "_source_file") == [
        ("ca", "Music", "region=ca/seed list+.json"),
        ("us", "Sport", "region=us/date=2024-04-20/list.json"),
    ]


def test_loads_crawled_tables_without_ingestion_metadata(spark):
    records_df = spark.sql("""
        SELECT 'a' AS video_id, '24.20.04' AS trending_date, 'us' AS region, 7L AS views,
            true AS comments_disabled, 'ignored' AS extra
        """)
    polls_df = spark.sql("""
        SELECT 'us' AS region, DATE '2024-04-20' AS date, hour,
            array(struct('x' AS etag, 'b' AS id, struct(hour AS viewCount) AS statistics)) AS items
        FROM VALUES (6), (18), (12) AS polls (hour)
        """)
    accepted_df = get_accepted_rows(
        deduplicate_and_validate(
            build_observations(
                to_raw_statistics(records_df), to_raw_responses(polls_df)
            )
        )
    )
    actual = values(
        accepted_df, "video_id", "trending_date", "views", "comments_disabled"
    )
    assert actual == [("a", BASE_DATE, 7, True), ("b", BASE_DATE, 18, False)]
    with pytest.raises(ValueError, match="lacks the columns video_id, trending_date"):
        to_raw_statistics(polls_df)
