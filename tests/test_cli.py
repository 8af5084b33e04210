"""End-to-end CLI tests, from synthetic files and tables through to Gold."""

import json
import shlex

import pytest

from chartlake import cli
from chartlake.jobs.quality import QUALITY_ALERTS
from chartlake.jobs.silver import SILVER_BY_REGION_DAY
from chartlake.jobs.uploads import MALFORMED_RECORDS
from chartlake.registry import all_queries
from tests.files import HEADER, export_line, write
from tests.rows import (
    at,
    calls,
    category_files,
    make_category_json,
    flat,
    item,
    responses,
    stored,
    values,
)


@pytest.fixture
def run(spark, lake, tmp_path, monkeypatch):
    """Return a function that runs a CLI command against the test lake.

    `{here}` expands to `tmp_path`, and `{name}` to the path of the table passed as `name`.
    """
    monkeypatch.setattr(cli, "start_session", lambda name, settings: spark)

    def run_command(command: str, **tables) -> int:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / name), mode="overwrite")
        paths = {name: tmp_path / name for name in tables}
        argv = shlex.split(command.format(here=tmp_path, **paths))
        if argv[0] != "query":
            argv += ["--lake", lake.root, "--database", lake.database]
        return cli.main(argv)

    return run_command


def read_catalog_table(lake, name: str, *columns: str) -> list:
    return values(lake.spark.table(f"{lake.database}.{name}"), *columns)


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == sorted(all_queries())


def test_query_writes_full_result(spark, run, folders, tmp_path):
    assert (
        run(f"query category_lookup --data {folders['sf0.001']} --output {{here}}/out")
        == 0
    )
    expected_df = all_queries()["category_lookup"](spark, folders["sf0.001"])
    assert spark.read.parquet(str(tmp_path / "out")).count() == expected_df.count() > 0


def test_individual_commands_build_gold_from_files_and_api_calls(
    spark, run, lake, tmp_path
):
    write(
        tmp_path,
        "exports/region=ca/export.csv",
        "\n".join([HEADER, *map(export_line, "ab")]),
    )
    write(tmp_path, "lists/region=ca/list.json", make_category_json(("1", "Music")))
    calls_df = calls(spark, {"body": json.dumps({"items": [item("c", views="7")]})})
    assert run("land --calls {log}", log=calls_df) == 0
    assert run("load-exports --files {here}/exports") == 0
    assert run("categories --lists {here}/lists") == 0
    polls_path = "{here}/lake/bronze/chart_documents"
    assert (
        run(
            f"silver --mode rebuild --flat {lake.database}.raw_statistics --polls {polls_path}"
        )
        == 0
    )
    assert run("quality") == cli.EXIT_REJECTED
    assert run("quality --min-rows 1") == 0
    assert run("gold") == run("refresh-daily") == 0
    actual = read_catalog_table(
        lake, "category_analytics", "region", "category_name", "total_views"
    )
    assert actual == [("ca", "Music", 200), ("us", "Music", 7)]
    assert read_catalog_table(lake, "daily_totals", "region", "total_views") == [
        ("ca", 200),
        ("us", 7),
    ]


def test_loads_most_recently_fetched_category_list(spark, run, lake):
    for hours, title in ((24, "Newer"), (0, "Older")):
        call = {"kind": "categories", "run_at": at(hours), "fetched_at": at(hours)}
        calls_df = calls(spark, call | {"body": make_category_json(("1", title))})
        assert run("land --calls {log}", log=calls_df) == 0
    assert run("categories --lists {here}/lake/bronze/category_documents") == 0
    assert read_catalog_table(lake, "categories", "region", "snippet_title") == [
        ("us", "Newer")
    ]


def test_builds_gold_from_external_table_without_categories(spark, run, lake):
    assert run("gold --statistics {rows}", rows=stored(spark, {})) == 0
    assert read_catalog_table(lake, "channel_analytics", "categories") == [["Unknown"]]
    assert run("refresh-channels --batch {here}/rows --number 1") == 0
    assert read_catalog_table(
        lake, "channel_totals", "total_views", "rank_in_region"
    ) == [(100, 1)]


def test_medallion_reports_quality_failure_and_resumes(spark, run, lake, tmp_path):
    write(tmp_path, "exports/region=ca/export.csv", f"{HEADER}\n{export_line('a')}")
    command = (
        "medallion --exports {here}/exports --notices {notices} --job-name nightly"
    )
    assert run(command, notices=category_files(spark, {})) == cli.EXIT_REJECTED
    assert run(command + " --min-rows 1", notices=category_files(spark, {})) == 0
    assert read_catalog_table(lake, "trending_analytics", "region", "total_videos") == [
        ("ca", 1)
    ]


def test_silver_load_and_maintenance_commands(spark, run, lake):
    records_df = flat(spark, {}, {"region": "gb", "trending_date": "2024-04-20"})
    assert (
        run("silver --mode strict --flat {records}", records=records_df)
        == cli.EXIT_REJECTED
    )
    assert read_catalog_table(lake, SILVER_BY_REGION_DAY.name, "region") == ["us"]
    assert (
        run("silver --mode upsert --flat {records} --job-name late", records=records_df)
        == 0
    )
    assert run("replay --load late --job-name replay") == run("compact") == 0
    polls_df = responses(spark, {"region": "jp"})
    assert (
        run(
            "single-source --bronze {polls} --regions jp --run-at 2024-05-01",
            polls=polls_df,
        )
        == 0
    )
    actual = values(lake.table(SILVER_BY_REGION_DAY).read(), "region", "_job_name")
    assert actual == [
        ("gb", "replay"),
        ("jp", "single-source-20240501_000000"),
        ("us", "late"),
    ]
    assert run("backfill --flat {records} --table reloaded", records=records_df) == 0
    assert read_catalog_table(lake, "reloaded", "region") == ["us"]
    assert run("purge --videos {records}", records=records_df) == 0
    assert read_catalog_table(lake, SILVER_BY_REGION_DAY.name, "region") == []


def test_gold_raises_when_silver_table_is_missing(run):
    with pytest.raises(
        FileNotFoundError, match="statistics_by_region_day was never written"
    ):
        run("gold")


def test_quality_checks_run_on_arbitrary_tables(spark, run, lake):
    command = "quality --check {rows} title absent --check {here}/gone --ranged likes --min-rows 1"
    assert (
        run(f"{command} --run-at 2024-04-20", rows=stored(spark, {"likes": -1}))
        == cli.EXIT_REJECTED
    )
    alerts_df = lake.table(QUALITY_ALERTS).read()
    assert values(alerts_df, "check_name", "missing_columns", "negative_count") == [
        ("null_pct", None, None),
        ("read_table", None, None),
        ("schema", ["absent"], None),
        ("value_range", None, 1),
    ]


def test_incremental_load_reads_files_once_and_preserves_history(
    spark, run, lake, tmp_path
):
    write(tmp_path, "lists/region=ca/list.json", make_category_json(("1", "Music")))
    write(tmp_path, "raw/region=ca/export.csv", f"{HEADER}\n{export_line('a')}")
    command = "medallion --exports {here}/raw --polls {here}/raw --lists {here}/lists --unseen"
    assert run(f"{command} --stop-after silver --job-name first") == 0
    write(tmp_path, "raw/region=ca/export.csv", f"{HEADER}\n{export_line('seen file')}")
    write(
        tmp_path,
        "raw/region=ca/date=2024-04-21/hour=06/a.json",
        json.dumps({"items": [item()]}),
    )
    assert run(f"{command} --stop-after silver --job-name second") == 0
    assert read_catalog_table(lake, "best_observations", "video_id") == ["a", "v"]


def test_incremental_single_source_load_reads_only_new_files(
    spark, run, lake, tmp_path
):
    for video_id in ("first", "second"):
        flat(spark, {"video_id": video_id}).write.parquet(
            str(tmp_path / "bronze"), mode="append"
        )
        assert run("single-source --bronze {here}/bronze --unseen") == 0
    actual = read_catalog_table(
        lake, SILVER_BY_REGION_DAY.name, "video_id", "_job_name"
    )
    assert [(video_id, job[-1]) for video_id, job in actual] == [
        ("first", "0"),
        ("second", "1"),
    ]


def test_stream_ingests_inbox_files(spark, run, lake):
    assert run("stream trending-now --inbox {polls}", polls=responses(spark, {})) == 0
    assert read_catalog_table(lake, "trending_now", "region", "video_id") == [
        ("us", "v")
    ]


def test_streams_load_only_new_raw_files_into_silver(run, lake, tmp_path):
    def run_streams() -> None:
        records_path = lake.path("bronze", "arrived_records", "batch=*")
        assert run("stream exports --inbox {here}/raw") == 0
        assert (
            run(
                f"stream silver-append --inbox {records_path} {{here}}/raw --polls-as json"
            )
            == 0
        )

    lines = [
        HEADER,
        export_line("a", "first"),
        "too,few",
        export_line("a", "corrected"),
    ]
    write(tmp_path, "raw/region=ca/export.csv", "\n".join(lines))
    run_streams()
    poll_json = json.dumps({"items": [item("b")]}, indent=2)
    write(tmp_path, "raw/region=ca/date=2024-04-20/hour=06/run.json", poll_json)
    run_streams()
    actual = read_catalog_table(
        lake, "appended_statistics", "batch", "video_id", "description"
    )
    assert actual == [(0, "a", "corrected"), (1, "b", None)]
    assert values(lake.table(MALFORMED_RECORDS).read(), "malformed_record") == [
        "too,few"
    ]


@pytest.mark.parametrize(
    "line", ["silver --mode upsert", "stream call-pairs --inbox {here}"]
)
def test_missing_sources_are_reported(run, line):
    with pytest.raises(SystemExit, match="--flat|2 inbox folders"):
        run(line)
