"""Tests for the physical plan properties required to run at scale."""

import re
from functools import partial

import pytest

from chartlake.analytics import queries as analytics
from chartlake.jobs.uploads import FLAT_BRONZE
from chartlake.plans import gold, silver
from chartlake.plans import queries as plans
from chartlake.plans.categories import build_category_lookup
from chartlake.quality import queries as quality
from chartlake.registry import all_queries
from chartlake.session import run_concurrently
from chartlake.sources.dataset import Dataset
from tests.plans import executed_plans, plan_of, get_plan_operators
from tests.rows import BASE_DATE, flat

REPORTS = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ in (analytics.__name__, plans.__name__, quality.__name__)
}
QUERIES_USING_DESCRIPTIONS = {
    "description_link_hosts",
    "silver_statistics",
    "union_sources",
}


@pytest.fixture(scope="module")
def report_plans(spark, folders) -> dict[str, str]:
    """Map each report to the physical plans of its materialized steps and final result."""

    def collect_plans(query) -> str:
        with executed_plans(spark) as intermediate_plans:
            df = query(spark, folders["sf0.001"])
        return "\n".join([*intermediate_plans, plan_of(df)])

    query_plans = run_concurrently(
        spark, *(partial(collect_plans, query) for query in REPORTS.values())
    )
    return dict(zip(REPORTS, query_plans, strict=True))


def test_intermediate_plans_are_captured(report_plans):
    assert report_plans["tag_centrality"].count("== Physical Plan ==") > 15


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_unneeded_description_reads(
    report_plans, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", report_plans[name]
    )
    reads_descriptions = bool(re.search("ReadSchema:.*description", report_plans[name]))
    assert reads_descriptions == (name in QUERIES_USING_DESCRIPTIONS)


def test_silver_uses_single_shuffle_with_map_side_deduplication(report_plans):
    operators = get_plan_operators(report_plans["silver_statistics"])
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


def test_lookup_is_broadcast_only_below_size_threshold(spark, folders, report_plans):
    assert "BroadcastHashJoin" in report_plans["category_enrichment"]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10b")
    try:
        plan = plan_of(plans.category_enrichment(spark, folders["sf0.001"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Broadcast" not in plan


def test_gold_prunes_columns_and_aggregates_before_any_shuffle_or_join(spark, folders):
    dataset = Dataset(spark, folders["sf0.001"])
    silver_df = dataset.stored_statistics
    lookup_df = build_category_lookup(dataset.category_lookup)
    category_df = gold.category_totals(silver_df, lookup_df)
    for plan in map(
        plan_of,
        (gold.trending_totals(silver_df), gold.video_totals(silver_df), category_df),
    ):
        expensive_ops = [
            op
            for op in get_plan_operators(plan)
            if re.search("Aggregate|Exchange|Join", op)
        ]
        assert expensive_ops[:2] == ["HashAggregate", "Exchange"]
        assert not re.search("ReadSchema:.*(description|tags)", plan)


def test_region_filter_prunes_bronze_partitions(spark, lake):
    bronze_table = lake.table(FLAT_BRONZE)
    bronze_table.overwrite_partitions(flat(spark, {}, {"region": "de"}))
    plan = plan_of(
        silver.build_lenient_statistics(bronze_table.read(), ["us", "gb"], BASE_DATE)
    )
    assert re.search(r"PartitionFilters: .*region.* IN \(us,gb\)", plan)


def test_chart_position_moves_prunes_unused_nested_fields(report_plans):
    (schema,) = set(
        re.findall("ReadSchema: (.*)", report_plans["chart_position_moves"])
    )
    assert (
        "items:array<struct<id:string,statistics:struct<viewCount:string>>>" in schema
    )
