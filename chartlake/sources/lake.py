"""Data lake tables, stored as plain partitioned directories that any engine can read.

Every write overwrites whole partitions, so retries never duplicate rows. Each table supports one
writer at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StructType

from chartlake.functions.paths import HIVE_DEFAULT_PARTITION
from chartlake.schemas import STRING
from chartlake.sources.catalog import Catalog, quoted
from chartlake.sources.dataset import create_local_dataframe
from chartlake.sources.filesystem import Folder
from chartlake.sources.scratch import TempFolder, get_shared_dir

log = logging.getLogger(__name__)

# Partition column values as strings. Null is represented by the empty string.
Partition = tuple[str, ...]

# Characters that Spark escapes in partition directory names.
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
# Safe as a separator because it cannot appear in a directory name.
_VALUE_SEPARATOR = "\0"
# Manifest file for the rewrite being published. Empty when no rewrite is pending.
_PENDING_DIR = "_pending"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    By default, writes rebalance rows by partition to produce a few evenly sized files. For a large
    table with few partitions, set `rebalance` to False to skip that shuffle; every task then writes
    a file to each partition.

    Rows are sorted by `sort_by` within each file, so that repeated values compress well.
    `compression` defaults to the session's codec.

    Rows that fail the SQL predicate `shown_where` are visible only to the table's writer.
    """

    layer: str
    name: str
    schema: StructType
    partition_by: tuple[str, ...]
    file_format: str = "parquet"
    rebalance: bool = True
    shown_where: str | None = None
    sort_by: tuple[str, ...] = ()
    compression: str | None = None

    def named(self, name: str) -> "TableSpec":
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)

    def partitioned_by(self, *columns: str) -> "TableSpec":
        """Return a copy of this spec partitioned by `columns`, with rebalancing enabled."""
        return replace(self, partition_by=columns, rebalance=True)


@dataclass(frozen=True)
class Lake:
    """A root directory with one subdirectory per layer, and the catalog database for its tables."""

    spark: SparkSession
    root: str
    database: str = "chartlake"

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in the session's shared directory, for runs without a target."""
        name = f"lake_{uuid.uuid4().hex}"
        return cls(spark, f"{get_shared_dir(spark)}/{name}", name)

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join((self.root.rstrip("/"), *parts))

    def folder(self, *parts: str) -> Folder:
        """Return a directory under the lake root, for control files."""
        return Folder(self.spark, self.path(*parts))

    def table(self, spec: TableSpec) -> "Table":
        """Return the table for `spec`, whether or not it has been written."""
        return Table(self, spec)


class Table:
    """A partitioned lake table. It reads as empty until it is first written."""

    def __init__(self, lake: Lake, spec: TableSpec):
        self.spark = lake.spark
        self.spec = spec
        self.path = lake.path(spec.layer, spec.name)
        self.folder = lake.folder(spec.layer, spec.name)
        self._catalog = Catalog(lake.spark, lake.database, lake.root)
        self.catalog_name = self._catalog.full_name(spec.name)
        self._staging = f"{self.path}/_staging"

    def read(self) -> DataFrame:
        """Read the table. Partitions with a pending rewrite are read from the staged copy."""
        if pending := self._pending_rewrite():
            staged_df, truncated = pending
            replaced = self.partitions_of(staged_df) | truncated
            unchanged_paths = [
                path
                for partition, path in self._folders().items()
                if partition not in replaced
            ]
            df = self._scan(unchanged_paths).unionByName(staged_df)
        else:
            df = self._scan([self.path] if self.is_written() else [])
        return df.filter(self.spec.shown_where) if self.spec.shown_where else df

    def read_written(self) -> DataFrame:
        """Like `read`, but raise `FileNotFoundError` if the table was never written."""
        if not self.is_written():
            raise FileNotFoundError(
                f"The table {self.spec.name} was never written to {self.path}."
            )
        return self.read()

    def is_written(self) -> bool:
        """Return whether the table has any partitions, including ones still being published."""
        has_partition_dir = self.folder.has_entry_starting(
            f"{self.spec.partition_by[0]}="
        )
        return has_partition_dir or bool(self.folder.read_text(_PENDING_DIR))

    def partitions(self, **filters: object) -> set[Partition]:
        """List the stored partitions, optionally filtered by partition column values.

        Writer only: this first completes any interrupted rewrite.
        """
        self._finish_rewrite()
        return set(self._folders(**filters))

    def leftover_copies(self) -> list[str]:
        """List staging directories orphaned by interrupted runs. The library never deletes these."""
        self._finish_rewrite()
        return Folder(self.spark, self._staging).matching("*")

    def stored_among(self, partitions: Iterable[Partition]) -> set[Partition]:
        """Return the given partitions that exist, without listing any directory. Writer only."""
        self._finish_rewrite()
        return {
            partition
            for partition in set(partitions)
            if self.folder.has(self._folder_of(partition))
        }

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions without listing any other directory. Writer only."""
        existing = sorted(self.stored_among(partitions))
        return self._scan(
            [f"{self.path}/{self._folder_of(partition)}" for partition in existing]
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in `df`: one small tuple per partition."""
        return {
            tuple(row)
            for row in df.select(*self._partition_values()).distinct().collect()
        }

    def falls_into(self, partitions: Iterable[Partition]) -> Column:
        """Build a predicate that matches rows in any of the given partitions."""
        partition_key = concat_ws(_VALUE_SEPARATOR, *self._partition_values())
        return partition_key.isin(
            [_VALUE_SEPARATOR.join(partition) for partition in partitions]
        )

    def overwrite_partitions(self, df: DataFrame, grouped: bool = False) -> None:
        """Overwrite the partitions present in `df`, leaving all other partitions untouched.

        Use this for data that can be recomputed, and `rewrite_partitions` for data read from the
        table itself. Set `grouped` to skip rebalancing when the rows are already well clustered;
        each task then writes one file per partition it has rows for.
        """
        self._finish_rewrite()
        self._publish(self._arranged(df, grouped))

    def rewrite_partitions(
        self,
        df: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
        covering: Iterable[Partition] = (),
        grouped: bool = False,
    ) -> None:
        """Safely overwrite partitions with data read from this table, using write-audit-publish.

        The data is fully staged and passed to `audit`, which may raise, before any existing file
        is modified. If publishing is interrupted, the next writer completes it from the staged copy.
        Partitions in `covering` that receive no rows are truncated.

        Unless the rows are already `grouped`, they are rebalanced before staging, so that
        publishing needs no shuffle.
        """
        self._finish_rewrite()
        staging_dir = TempFolder(self.spark, self._staging)
        try:
            staged_df = staging_dir.store(
                self._arranged(df, grouped), self.spec.compression
            )
            if audit:
                audit(staged_df)
        except Exception:
            staging_dir.remove()
            raise
        truncated = set(covering) and set(covering) - self.partitions_of(staged_df)
        self.folder.write_text(
            _PENDING_DIR,
            json.dumps({"copy": staging_dir.name, "emptied": list(truncated)}),
        )
        self._finish_rewrite()
        staging_dir.remove()

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`, which may be derived from the table itself."""
        if self.is_written():
            self.rewrite_partitions(df, covering=self.partitions())
        else:
            self.overwrite_partitions(df)

    def put(self, partition_value: str | int, df: DataFrame) -> None:
        """Overwrite the data for one value of the first partition column, even if `df` is empty.
        This lets a load or batch append its rows to a log table exactly once."""
        self._fill_folder((str(partition_value),), df)

    def get(self, partition_value: str | int) -> DataFrame:
        """Read the rows written by `put` for a partition value, without the partition column."""
        return self.read_partitions([(str(partition_value),)]).drop(
            self.spec.partition_by[0]
        )

    def register(self, changed_partitions: Iterable[Partition] | None = None) -> None:
        """Register the table and its partitions in the catalog, behind a view if it hides rows.

        If the table is already registered, pass `changed_partitions` to skip full partition discovery.
        """
        spec, catalog = self.spec, self._catalog
        name = f"{spec.name}_stored" if spec.shown_where else spec.name
        layout = (spec.schema, spec.partition_by, spec.file_format, self.folder)
        if not catalog.add_table(name, *layout) and changed_partitions is not None:
            catalog.add_partitions(
                name, spec.partition_by, sorted(self.stored_among(changed_partitions))
            )
        elif self.is_written():
            catalog.find_partitions(name)
        if spec.shown_where:
            catalog.add_view(spec.name, name, spec.shown_where)

    def _partition_values(self) -> list[Column]:
        string_cols = (col(name).cast("string") for name in self.spec.partition_by)
        return [coalesce(column, lit("")) for column in string_cols]

    def _arranged(self, df: DataFrame, grouped: bool) -> DataFrame:
        columns = self.spec.partition_by
        df = df.to(self.spec.schema)
        if self.spec.rebalance and not grouped:
            # Spark coalesces small partitions and splits skewed ones across tasks.
            df = df.hint("rebalance", *columns)
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*columns, *self.spec.sort_by)
        return df

    def _publish(self, df: DataFrame) -> None:
        self._save(df.write.partitionBy(*self.spec.partition_by), self.path, "dynamic")
        log.info("Wrote %s.", self.path)

    def _save(
        self, writer: DataFrameWriter, location: str, overwrite_mode: str
    ) -> None:
        if self.spec.compression:
            writer = writer.option("compression", self.spec.compression)
        writer = writer.option("partitionOverwriteMode", overwrite_mode)
        writer.save(location, self.spec.file_format, "overwrite")

    def _fill_folder(self, prefix: Partition, df: DataFrame) -> None:
        """Overwrite the directory for the given values of the leading partition columns."""
        columns = self.spec.partition_by
        static_cols = columns[: len(prefix)]
        dynamic_cols = columns[len(prefix) :]
        write_schema = StructType(
            [field for field in self.spec.schema if field.name not in static_cols]
        )
        df = (
            df.to(write_schema).hint("rebalance", *dynamic_cols)
            if self.spec.rebalance
            else df.to(write_schema)
        )
        location = f"{self.path}/{self._folder_of(prefix)}"
        self._save(df.write.partitionBy(*dynamic_cols), location, "static")

    def _pending_rewrite(self) -> tuple[DataFrame, set[Partition]] | None:
        """Return the staged data and partitions to truncate for the pending rewrite, if any."""
        manifest_json = self.folder.read_text(_PENDING_DIR)
        if not manifest_json:
            return None
        manifest = json.loads(manifest_json)
        staged_df = self.spark.read.schema(self.spec.schema).parquet(
            f"{self._staging}/{manifest['copy']}"
        )
        return staged_df, set(map(tuple, manifest["emptied"]))

    def _finish_rewrite(self) -> None:
        if pending := self._pending_rewrite():
            staged_df, truncated = pending
            self._publish(staged_df)
            for partition in truncated:
                self._fill_folder(partition, staged_df.limit(0))
            self.folder.write_text(_PENDING_DIR, "")

    def _folder_of(self, prefix: Partition) -> str:
        return "/".join(map(_format_partition_dir, self.spec.partition_by, prefix))

    def _folders(self, **filters: object) -> dict[Partition, str]:
        columns = self.spec.partition_by
        filter_dirs = {
            name: _format_partition_dir(name, str(value))
            for name, value in filters.items()
        }
        paths = self.folder.matching(
            "/".join(filter_dirs.get(name, f"{name}=*") for name in columns)
        )
        return {
            tuple(map(_parse_partition_value, path.split("/")[-len(columns) :])): path
            for path in paths
        }

    def _scan(self, locations: list[str]) -> DataFrame:
        schema = self.spec.schema
        if not locations:
            return create_local_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.load(locations, self.spec.file_format)
        # String partition columns are never null here, so the Hive default partition maps to ''.
        string_cols = [
            name for name in self.spec.partition_by if schema[name].dataType == STRING
        ]
        return df.fillna("", string_cols).select(*map(quoted, schema.names))


def _format_partition_dir(column: str, value: str) -> str:
    escaped = re.sub(
        _PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{column}={escaped or HIVE_DEFAULT_PARTITION}"


def _parse_partition_value(segment: str) -> str:
    value = segment.partition("=")[2]
    return "" if value == HIVE_DEFAULT_PARTITION else unquote(value)
