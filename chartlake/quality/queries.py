"""Data quality audit queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.quality import bronze_audits, silver_audits
from chartlake.quality.faults import count_violations
from chartlake.quality.gate import CheckedTable
from chartlake.quality.sampling import check_sampled_nulls
from chartlake.sources.dataset import Dataset


def _load_bronze(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.raw_statistics, dataset.raw_responses


def bronze_preclean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and negative views in both sources before cleaning."""
    return bronze_audits.profile_raw_sources(*_load_bronze(spark, data_dir))


def invalid_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date strings that would fail a strict load."""
    return bronze_audits.invalid_dates(*_load_bronze(spark, data_dir))


def unreadable_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that casting would silently convert to null or zero."""
    return bronze_audits.count_unreadable_values(*_load_bronze(spark, data_dir))


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by outcome: dropped, quarantined, superseded or published."""
    return bronze_audits.count_row_outcomes(*_load_bronze(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat export against the polled charts, per region and day."""
    return bronze_audits.reconcile_sources(*_load_bronze(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between an observation's chart date and its arrival."""
    return bronze_audits.profile_late_arrivals(*_load_bronze(spark, data_dir))


def response_envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose payload, metadata and partition values are inconsistent."""
    return bronze_audits.find_envelope_mismatches(
        Dataset(spark, data_dir).raw_responses
    )


def poll_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a region has no polled data."""
    return bronze_audits.find_coverage_gaps(Dataset(spark, data_dir).raw_responses)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that append runs have introduced in Silver."""
    return silver_audits.find_duplicate_keys(Dataset(spark, data_dir).stored_statistics)


def final_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the final pre-publish gate in the stored table, per region."""
    return count_violations(Dataset(spark, data_dir).stored_statistics, "region")


def quality_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality checks applied to each region and day of Silver."""
    return silver_audits.check_partition_quality(
        Dataset(spark, data_dir).stored_statistics
    )


def category_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag category IDs that are unused or have missing or conflicting titles."""
    dataset = Dataset(spark, data_dir)
    return silver_audits.check_lookup_coverage(
        dataset.stored_statistics, dataset.stored_categories
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a region's row count is zero, unusually low or unusually high."""
    return silver_audits.detect_volume_anomalies(
        Dataset(spark, data_dir).stored_statistics
    )


def quality_gate_sampled(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Run the null rate checks on a uniform sample of each Silver table."""
    dataset = Dataset(spark, data_dir)
    statistics = CheckedTable.statistics(
        "stored_statistics", lambda: dataset.stored_statistics
    )
    categories = CheckedTable.categories(
        "stored_categories", lambda: dataset.stored_categories
    )
    return check_sampled_nulls(statistics, seed=seed).unionByName(
        check_sampled_nulls(categories, seed=seed)
    )
