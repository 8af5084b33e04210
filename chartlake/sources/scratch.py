"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A written result survives the loss of any executor, starts a fresh lineage, and has a known size.
It needs no broadcast hint: Spark broadcasts a written join side if its files are under
`spark.sql.autoBroadcastJoinThreshold`, and otherwise shuffles it and splits skewed keys.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from chartlake.sources.filesystem import Folder

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Codec for text-heavy data, which Spark's default codec compresses poorly.
TEXT_CODEC = "zstd"


class TempFolder(Folder):
    """A randomly named temporary directory under `parent`. The library deletes no other kind."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"work-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def store(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Write `rows` to the directory as Parquet and return a DataFrame over the written files."""
        rows.write.option(_SUCCESS_MARKER_CONF, False).parquet(
            self.location, compression=compression
        )
        return rows.sparkSession.read.schema(rows.schema).parquet(self.location)

    def move_into(self, parent: str) -> None:
        """Move the directory and its contents under `parent` in a single rename."""
        target = self._new_path(parent, self.name)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._path, target):
            raise OSError(f"Could not move {self.location} into {parent}.")

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._system.deleteOnExit(self._path)


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="chartlake-")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_temp_dir()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to temporary files that are deleted when the application exits."""
    temp_dir = TempFolder(rows.sparkSession, get_shared_dir(rows.sparkSession))
    materialized_df = temp_dir.store(rows)
    temp_dir.remove_at_exit()
    return materialized_df


class Workspace(AbstractContextManager):
    """Context manager that tracks a computation's intermediate results and deletes them on exit."""

    def __init__(self) -> None:
        self._held: list[tuple[DataFrame, TempFolder]] = []

    def store(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize `rows` and return a DataFrame over the written files."""
        temp_dir = TempFolder(rows.sparkSession, get_shared_dir(rows.sparkSession))
        try:
            materialized_df = temp_dir.store(rows, compression)
        except Exception:
            temp_dir.remove()
            raise
        self._held.append((materialized_df, temp_dir))
        return materialized_df

    def release(self, rows: DataFrame) -> None:
        """Delete the files behind a DataFrame returned by `store`. Other DataFrames are ignored."""
        for materialized_df, temp_dir in self._held:
            if materialized_df is rows:
                temp_dir.remove()
        self._held = [entry for entry in self._held if entry[0] is not rows]

    def __exit__(self, *error: object) -> None:
        while self._held:
            self._held.pop()[1].remove()


@contextmanager
def staged(rows: DataFrame, compression: str | None = None) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block."""
    with Workspace() as workspace:
        yield workspace.store(rows, compression)
