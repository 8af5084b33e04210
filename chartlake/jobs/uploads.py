"""Load uploaded CSV exports into the flat Bronze table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    when,
    zeroifnull,
)

from chartlake.functions.paths import file_name_for, region_of
from chartlake.jobs.run import Run
from chartlake.operators.dedup import first_per_key
from chartlake.plans.observations import build_observations
from chartlake.schemas import RAW_STATISTICS, REGION_DAY_KEY, STRING, record
from chartlake.session import run_concurrently
from chartlake.sources.bronze_files import write_files, read_exports, read_polls
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.sources.scratch import materialize, staged

FLAT_BRONZE = TableSpec(
    "bronze",
    "raw_statistics",
    record(RAW_STATISTICS, object_key=STRING),
    ("region",),
    rebalance=False,
)
MALFORMED_RECORDS = TableSpec(
    "quarantine",
    "malformed_records",
    record(load=STRING, object_key=STRING, region=STRING, malformed_record=STRING),
    ("load",),
)


def write_upload_files(uploads: DataFrame, root: str) -> None:
    """Write the latest upload for each object key as a file under `root`."""
    file_name = file_name_for(col("object_key")).alias("name")
    write_files(_get_latest_uploads(uploads).select(file_name, "body"), root)


def _get_latest_uploads(uploads: DataFrame) -> DataFrame:
    return first_per_key(
        uploads, ["object_key"], [desc("uploaded_at"), desc("upload_id")]
    )


def quarantine_malformed(records: DataFrame, lake: Lake, load_name: str) -> DataFrame:
    """Quarantine materialized records with the wrong field count and return the valid records."""
    is_valid = isnull("malformed_record")
    lake.table(MALFORMED_RECORDS).put(load_name, records.filter(~is_valid))
    return records.filter(is_valid)


def read_valid_records(root: str, lake: Lake, run: Run) -> DataFrame:
    """Parse the CSV files under `root` once, quarantine malformed records and return the rest."""
    return quarantine_malformed(
        materialize(read_exports(lake.spark, root)), lake, run.job_name
    )


def load_exports(root: str, lake: Lake, run: Run) -> Table:
    """Rebuild the flat Bronze regions that have CSV files under `root`."""
    bronze = lake.table(FLAT_BRONZE)
    with staged(read_exports(lake.spark, root)) as records:
        bronze.overwrite_partitions(quarantine_malformed(records, lake, run.job_name))
    return bronze


def summarize_upload_outcomes(uploads: DataFrame, lake: Lake, run: Run) -> DataFrame:
    """Count each upload's `loaded` records and the `malformed` records quarantined by `run`.

    `status` is `replaced` if the object key was uploaded again, `empty` if the upload has no
    records, `malformed` if it has no valid records, and `loaded` otherwise.
    """
    loaded = (
        lake.table(FLAT_BRONZE).read().select("object_key", lit(True).alias("sound"))
    )
    quarantined = (
        lake.table(MALFORMED_RECORDS).get(run.job_name).select("object_key", lit(False))
    )
    counts = (
        loaded.union(quarantined)
        .groupBy("object_key")
        .agg(
            count_if("sound").alias("loaded"),
            count_if(~col("sound")).alias("malformed"),
        )
    )
    latest_uploads = _get_latest_uploads(uploads).select(
        "object_key", col("upload_id").alias("placed_id")
    )
    is_latest = col("upload_id") == col("placed_id")
    count_columns = {
        name: zeroifnull(when(is_latest, col(name))) for name in ("loaded", "malformed")
    }
    status = when(~is_latest, "replaced")
    for name, count in count_columns.items():
        status = status.when(count > 0, name)
    return uploads.join(
        latest_uploads.join(counts, "object_key", "left"), "object_key"
    ).select(
        "upload_id",
        "object_key",
        region_of(col("object_key")).alias("region"),
        status.otherwise("empty").alias("status"),
        *(count.alias(name) for name, count in count_columns.items()),
    )


def count_folder_contents(
    spark: SparkSession, root: str, regions: Sequence[str]
) -> DataFrame:
    """Return daily totals per source for `regions` from the CSV and JSON files under `root`."""
    exports, polls = run_concurrently(
        spark,
        lambda: read_exports(spark, root, regions),
        lambda: read_polls(spark, root, regions),
    )
    return (
        build_observations(exports.filter(isnull("malformed_record")), polls, ["views"])
        .groupBy("source", *REGION_DAY_KEY)
        .agg(
            F.count("*").alias("observations"),
            count_distinct("video_id").alias("videos"),
            zeroifnull(F.sum("views")).alias("total_views"),
        )
    )
