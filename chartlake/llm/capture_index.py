"""Merge sorted runs of captures into a single index, ordered by URL key and capture time.

The captures are range-partitioned into partitions of bounded size. Each task receives one slice of
every run that overlaps its range and performs a k-way merge with a loser tree, at log k comparisons
per capture. A URL with a very large number of captures simply spans several partitions.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from chartlake.llm.arrays import expand_ranges, find_run_starts
from chartlake.schemas import INT, LONG, record
from chartlake.sources.dataset import create_local_dataframe
from chartlake.sources.scratch import materialize

# Only `page_id` is nullable, and nulls sort first.
CAPTURE_ORDER = ("url_key", "captured_at", "page_id", "record_id")
# Capped because one small summary per range is collected to the driver and broadcast.
MAX_RANGES = 2**20

_RANGE_OFFSETS_SCHEMA = record(_range=INT, _earlier=LONG, _earlier_of_url=LONG)


def loser_tree_merge(runs: Sequence[Iterable[Any]]) -> Iterator[Any]:
    """Merge ascending runs of non-None items into one sorted stream. Earlier runs win ties.

    The runs are the leaves of a tournament tree. Each internal node stores the loser of its
    comparison, so advancing the winning run only repeats the comparisons on its path to the root.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)
    heads = [next(iterator, None) for iterator in iterators]

    def sorts_before(run: int, other: int) -> bool:
        if heads[run] is None or heads[other] is None:
            return heads[other] is None
        return heads[run] <= heads[other] if run < other else heads[run] < heads[other]

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if sorts_before(left, right) else (right, left)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def merge_runs(runs: DataFrame, range_captures: int = 200_000) -> DataFrame:
    """Merge all runs into a materialized table sorted by `CAPTURE_ORDER` within and across files.

    `runs` is the output of `warc.write_archives`, or a union of several outputs. Adds two 1-based
    row numbers: `sequence` over the whole index and `capture_no` within each URL key.
    Each task holds about `range_captures` entries.
    """
    spark = runs.sparkSession
    num_ranges = max(
        math.ceil(runs.count() / range_captures), spark.sparkContext.defaultParallelism
    )
    if num_ranges > MAX_RANGES:
        raise ValueError(
            f"These runs need more than {range_captures} captures per range."
        )
    entries = runs.drop("sequence", "capture_no", *_RANGE_OFFSETS_SCHEMA.names)
    partitioned = entries.repartitionByRange(num_ranges, *CAPTURE_ORDER)
    # This only restores each run's order after the shuffle; it does not compare capture keys.
    partitioned = partitioned.sortWithinPartitions("file", "run_position")
    output_schema = (
        StructType([*entries.schema]).add("sequence", LONG).add("capture_no", LONG)
    )
    merged = partitioned.mapInArrow(_merge_range, output_schema).drop("run_position")
    merged = materialize(merged.withColumn("_range", spark_partition_id()))
    summaries = merged.groupBy("_range").agg(
        count("*").alias("size"),
        F.min("url_key").alias("first_key"),
        F.max(struct("url_key", "capture_no")).alias("last"),
    )
    offsets = create_local_dataframe(
        spark,
        _RANGE_OFFSETS_SCHEMA,
        _compute_range_offsets(sorted(summaries.collect())),
    )
    sequence = col("sequence")
    capture_no = col("capture_no")
    url_offset = when(capture_no == sequence, col("_earlier_of_url")).otherwise(0)
    row_numbers = {
        "sequence": sequence + col("_earlier"),
        "capture_no": capture_no + url_offset,
    }
    index = merged.join(broadcast(offsets), "_range").withColumns(row_numbers)
    return index.drop(*_RANGE_OFFSETS_SCHEMA.names)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one partition's run slices and number the rows within the partition and per URL key."""
    if not (batches := list(batches)):
        return
    entries = pa.Table.from_batches(batches)
    url_key, captured_at, page_id, record_id = (entries[name] for name in CAPTURE_ORDER)
    sort_columns = (
        url_key,
        captured_at.cast("int64"),
        page_id.fill_null(-(2**63)),
        record_id,
    )
    keys = list(
        zip(
            *(column.to_numpy().tolist() for column in sort_columns),
            range(len(entries)),
        )
    )
    run_bounds = [*find_run_starts(entries["file"].to_numpy()), len(entries)]
    slices = [keys[start:end] for start, end in pairwise(run_bounds)]
    merged = entries.take([key[-1] for key in loser_tree_merge(slices)])
    url_counts = np.diff(
        find_run_starts(merged["url_key"].to_numpy()), append=len(merged)
    )
    capture_no = expand_ranges(np.ones_like(url_counts), url_counts)[1]
    merged = merged.append_column("sequence", pa.array(np.arange(len(merged)) + 1))
    yield from merged.append_column("capture_no", pa.array(capture_no)).to_batches(
        2**14
    )


def _compute_range_offsets(summaries: Iterable[Row]) -> list[dict[str, int]]:
    """For each range, count the rows in preceding ranges, in total and for its first URL key."""
    offsets = []
    row_offset = 0
    last_key = None
    last_key_count = 0
    for summary in summaries:
        url_offset = last_key_count if summary.first_key == last_key else 0
        offsets.append(
            dict(
                zip(
                    _RANGE_OFFSETS_SCHEMA.names,
                    (summary["_range"], row_offset, url_offset),
                )
            )
        )
        row_offset += summary.size
        last_key, last_key_count = summary.last
        last_key_count += url_offset if last_key == summary.first_key else 0
    return offsets
