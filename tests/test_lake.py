"""Tests for lake tables and the shared scratch directory for intermediate results."""

import shutil
from dataclasses import replace
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, desc

from chartlake.operators.merge import merge_into
from chartlake.schemas import LONG, STRING, record
from chartlake.session import new_session_with_defaults, run_concurrently
from chartlake.sources.dataset import create_local_dataframe, try_open_table, open_table
from chartlake.sources.filesystem import Folder
from chartlake.sources.lake import Table, TableSpec
from chartlake.sources.scratch import Workspace, materialize, get_shared_dir, staged
from tests.files import crashing, get_data_file_mtimes
from tests.rows import values

SPEC = TableSpec(
    "silver", "things", record(region=STRING, key=LONG, amount=LONG), ("region",)
)


def make_df(spark, *rows):
    records = [dict(zip(SPEC.schema.names, row, strict=True)) for row in rows]
    return create_local_dataframe(spark, SPEC.schema, records)


def collect_rows(table: Table) -> list:
    return values(table.read(), *SPEC.schema.names)


@pytest.fixture
def table(spark, lake) -> Table:
    seeded_table = lake.table(SPEC)
    seeded_table.overwrite_partitions(
        make_df(spark, ("gb", 1, 10), ("us", 1, 20), ("us", 2, 30))
    )
    return seeded_table


def test_missing_table_reads_as_empty_and_try_open_returns_none(spark, lake):
    assert collect_rows(lake.table(SPEC)) == []
    assert try_open_table(spark, lake.table(SPEC).path) is None
    assert try_open_table(spark, "no_such_table") is None


def test_overwrite_leaves_other_partitions_untouched(spark, table):
    mtimes_before = get_data_file_mtimes(table, "region=gb")
    for _ in range(2):
        table.overwrite_partitions(make_df(spark, ("us", 3, 40)))
    assert collect_rows(table) == [("gb", 1, 10), ("us", 3, 40)]
    assert get_data_file_mtimes(table, "region=gb") == mtimes_before


def test_special_partition_values_round_trip(spark, lake):
    regions = sorted(["", " ", "007", "a/b=c", "%41", "é 😀", "x*[1]{2}"])
    table = lake.table(SPEC)
    table.overwrite_partitions(make_df(spark, *[(region, 1, 1) for region in regions]))
    assert values(table.read(), "region") == regions
    assert (
        values(table.read_partitions((region,) for region in regions), "region")
        == regions
    )


def test_rejected_rewrite_preserves_data_and_cleans_up_staging(table):
    mtimes_before = get_data_file_mtimes(table)
    with pytest.raises(ValueError, match="refused"):
        table.rewrite_partitions(
            table.read(), mock.Mock(side_effect=ValueError("refused"))
        )
    assert get_data_file_mtimes(table) == mtimes_before
    assert not list(Path(table.path, "_staging").iterdir())


def test_rewrite_recovers_from_crash_during_publish(table):
    doubled_df = (
        table.read().filter("region = 'us'").withColumn("amount", col("amount") * 2)
    )
    with crashing(Table, "_publish"):
        table.rewrite_partitions(doubled_df)
    # Simulate the worst case: the old partition is deleted but the new one is not yet published.
    shutil.rmtree(Path(table.path, "region=us"))
    expected = [("gb", 1, 10), ("us", 1, 40), ("us", 2, 60)]
    assert collect_rows(table) == expected
    assert table.partitions() == {("gb",), ("us",)}
    assert values(table.spark.read.parquet(table.path), *SPEC.schema.names) == expected


def test_rewrite_can_empty_a_partition(spark, table):
    table.rewrite_partitions(make_df(spark, ("us", 9, 9)), covering=[("gb",), ("us",)])
    assert collect_rows(table) == [("us", 9, 9)]


def test_put_overwrites_the_given_partition(spark, table):
    table.put("a/b", make_df(spark, ("", 5, 5)))
    table.put("us", make_df(spark))
    assert values(table.get("a/b"), "key") == [5]
    assert collect_rows(table) == [("a/b", 5, 5), ("gb", 1, 10)]


def test_merge_keeps_top_ranked_row_and_is_idempotent(spark, table):
    mtimes_before = get_data_file_mtimes(table, "region=gb")
    updates_df = make_df(spark, ("us", 1, 99), ("us", 2, 0), ("fr", 1, 1), ("fr", 1, 2))
    for _ in range(2):
        merge_into(table, updates_df, ["region", "key"], [desc("amount")])
    assert collect_rows(table) == [
        ("fr", 1, 2),
        ("gb", 1, 10),
        ("us", 1, 99),
        ("us", 2, 30),
    ]
    assert get_data_file_mtimes(table, "region=gb") == mtimes_before


def test_merge_and_register_avoid_directory_listing(spark, table):
    table.register()
    updates_df = make_df(spark, ("us", 1, 99), ("it's", 1, 1))
    with mock.patch.object(
        Folder, "matching", side_effect=AssertionError("listed folders")
    ):
        merge_into(table, updates_df, ["region", "key"])
        table.register(table.partitions_of(updates_df))
    actual = values(spark.table(table.catalog_name), "region", "amount")
    assert actual == [("gb", 10), ("it's", 1), ("us", 30), ("us", 99)]


def test_reregistering_picks_up_new_and_overwritten_partitions(spark, table):
    table.register()
    assert open_table(spark, table.catalog_name).count() == 3
    table.overwrite_partitions(make_df(spark, ("fr", 1, 1), ("us", 7, 7)))
    table.register()
    catalog_df = open_table(spark, table.catalog_name, SPEC.schema)
    assert values(catalog_df, "region", "key") == [("fr", 1), ("gb", 1), ("us", 7)]


def test_register_rejects_catalog_name_conflict(lake, table):
    table.register()
    with pytest.raises(ValueError, match="already names"):
        replace(lake, root=lake.root + "-other").table(SPEC).register()


def test_control_files_are_fully_overwritten(lake):
    folder = lake.folder("control")
    assert folder.read_text("_note") is None
    for text in ("first and longer", "é"):
        folder.write_text("_note", text)
    assert folder.read_text("_note") == "é"
    assert [file.name for file in Path(lake.path("control")).iterdir()] == ["_note"]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3))
    with staged(spark.range(3)) as staged_df:
        files = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (materialized_df, staged_df)
        ]
    assert all(file.is_relative_to(checkpoint_dir) for file in files)
    assert [file.exists() for file in files] == [True, False]


def test_workspace_deletes_files_on_release_and_on_exit(spark):
    with Workspace() as workspace:
        stored_dfs = [workspace.store(spark.range(3)) for _ in range(2)]
        files = [Path(urlparse(df.inputFiles()[0]).path) for df in stored_dfs]
        workspace.release(stored_dfs[0])
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()


def test_shared_dir_requires_checkpoint_dir_on_a_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_run_concurrently_finishes_all_actions_before_raising(spark):
    other_action = mock.Mock()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, other_action)
    other_action.assert_called_once()
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]


def test_new_session_with_defaults_leaves_parent_conf_unchanged(spark):
    conf_before = spark.conf.getAll
    defaults = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.openCostInBytes": "7",
    }
    job_session = new_session_with_defaults(spark, defaults)
    assert [job_session.conf.get(key) for key in defaults] == ["8", "7"]
    assert job_session.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
    assert spark.conf.getAll == conf_before
