"""Tests that every query expressible in SQL exactly matches its SQL definition run in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from chartlake.definitions import has_definition
from chartlake.registry import all_queries
from tests.comparison import assert_matches_definition

QUERIES = all_queries()
# These are tested against exact results in `test_estimates` and on held-out days in `test_models`.
WITHOUT_DEFINITION = {
    "approx_distinct_reach",
    "approx_heavy_tags",
    "approx_view_quantiles",
    "quality_gate_sampled",
    "channel_segments",
    "next_day_views_forecast",
    "next_region_prediction",
    "stays_trending_classifier",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def compare(name: str, dataset: str) -> None:
        assert_matches_definition(
            QUERIES[name](spark, folders[dataset]), name, folders[dataset]
        )

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(filter(has_definition, QUERIES)))
@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
