"""Test helpers for writing source files, inspecting table files and injecting failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from chartlake.schemas import FLAT_COLUMNS
from chartlake.sources.deliveries import read_file_stream
from chartlake.sources.lake import Lake, Table

HEADER = ",".join(FLAT_COLUMNS)


def export_line(video_id: str, description: str = "") -> str:
    """Return a valid CSV export record."""
    return f"{video_id},24.20.04,Title,Channel,1,,,100,,,,,,,,{description}"


def write(root: Path, name: str, text: str) -> None:
    """Write a file without translating line endings."""
    (root / name).parent.mkdir(parents=True, exist_ok=True)
    (root / name).write_bytes(text.encode())


def arrive(lake: Lake, rows: DataFrame, source: str = "main") -> DataFrame:
    """Append rows to a source directory as one file and return a stream over that directory."""
    source_dir = lake.path("inbox", source)
    rows.coalesce(1).write.parquet(source_dir, mode="append")
    return read_file_stream(lake.spark, source_dir, rows.schema)


def get_data_file_mtimes(table: Table, subdir: str = "") -> dict[Path, int]:
    """Return the modification time of each data file in a table or one of its subdirectories."""
    files = Path(table.path, subdir).rglob("part-*")
    return {
        file: file.stat().st_mtime_ns for file in files if "_staging" not in file.parts
    }


@contextmanager
def crashing(owner: object, step: str, after: bool = False) -> Iterator[None]:
    """Inject a failure into `step` on `owner` and assert that the block raises it.

    The failure occurs before the step runs or, if `after` is set, as soon as it completes.
    """
    original = getattr(owner, step)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise OSError("made-up outage")

    with mock.patch.object(owner, step, inject_failure), pytest.raises(
        Exception, match="made-up outage"
    ):
        yield
