"""Read-only queries that run individual medallion pipeline steps on a directory of source tables.

They expose intermediate results, which helps when debugging unexpected values.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chartlake.plans import categories, silver
from chartlake.plans import observations as obs
from chartlake.schemas import CATEGORY, KEY, LONG, ORIGIN, STATISTICS, STRING, record
from chartlake.sources.dataset import Dataset, create_local_dataframe


def _observations(
    spark: SparkSession, data_dir: str, fields: list[str] | None = None
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return obs.build_observations(dataset.raw_statistics, dataset.raw_responses, fields)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uncleaned observations from both sources in the common schema, with lineage columns."""
    return _observations(spark, data_dir).select(*STATISTICS.names, *ORIGIN.names)


def silver_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the two-source load and return the rows it would publish."""
    return silver.get_accepted_rows(
        silver.deduplicate_and_validate(_observations(spark, data_dir))
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations the two-source load would quarantine, with lineage and reason."""
    fields = ["title", "views"]
    rejected = silver.get_rejected_rows(
        silver.deduplicate_and_validate(_observations(spark, data_dir, fields))
    )
    return rejected.select(*KEY, *fields, *ORIGIN.names, "reason")


def silver_change_feed(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 3, 9, tzinfo=UTC),
) -> DataFrame:
    """Return the Silver inserts and updates processed at or after `since`."""
    return silver.build_change_feed(
        Dataset(spark, data_dir).stored_statistics, lit(since)
    )


def reference_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each category file, keeping its last entry for each ID."""
    parsed = categories.parse_files(Dataset(spark, data_dir).category_files)
    return categories.deduplicate_entries(categories.explode_entries(parsed)).select(
        "file_id", *CATEGORY.names
    )


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name that Gold gives each category id; empty without a usable category table."""
    lookup = categories.build_category_lookup(Dataset(spark, data_dir).category_lookup)
    if lookup is None:
        return create_local_dataframe(
            spark, record(category_id=LONG, category_name=STRING)
        )
    return lookup


def category_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored row with its category name."""
    dataset = Dataset(spark, data_dir)
    lookup = categories.build_category_lookup(dataset.category_lookup)
    enriched = categories.with_category_name(dataset.stored_statistics, lookup)
    return enriched.select(
        *KEY, "_processed_at", "category_id", "category_name", "views"
    )
