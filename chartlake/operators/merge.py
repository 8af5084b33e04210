"""Upserts into partitioned tables."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit

from chartlake.operators.dedup import Columns, first_per_key
from chartlake.sources.lake import Partition, Table


def new_rows_first() -> Column:
    """Return a sort expression for a merge's `order` that ranks new rows before existing ones."""
    return desc("_is_new")


def merge_into(
    table: Table,
    changes: DataFrame,
    key: Sequence[str],
    order: Columns = (),
    audit: Callable[[DataFrame], None] | None = None,
    touched: Iterable[Partition] | None = None,
    distinct_keys: bool = False,
) -> None:
    """Upsert rows into a table, rewriting only the affected partitions.

    For each key, keeps the first existing or new row by `order`, preferring a new row on ties. All
    rows for a key must belong to the same partition. The merge is idempotent. `audit` is called on
    the merged partitions before they are published and may raise.

    `changes` is evaluated twice unless the caller passes the affected partitions as `touched`.

    Set `distinct_keys` if neither side has duplicate keys. There is then no key skew, so a single
    range shuffle can both rank the rows and cluster them by partition. Sampling the range
    boundaries costs one extra read. The result is the same either way.
    """
    df = changes.to(table.spec.schema).withColumn("_is_new", lit(True))
    if touched is None:
        touched = table.partitions_of(changes) if table.is_written() else ()
    existing_partitions = table.stored_among(touched)
    if existing_partitions:
        df = df.unionByName(
            table.read_partitions(existing_partitions).withColumn("_is_new", lit(False))
        )
    if distinct_keys:
        key = list(dict.fromkeys((*table.spec.partition_by, *key)))
        df = df.repartitionByRange(*key)
    merged = first_per_key(df, key, [*order, new_rows_first()])
    if existing_partitions or audit:
        table.rewrite_partitions(merged, audit, grouped=distinct_keys)
    else:
        table.overwrite_partitions(merged, grouped=distinct_keys)


def merge_unique(
    table: Table,
    changes: DataFrame,
    touched: set[Partition],
    key: Sequence[str],
    order: Columns = (),
) -> None:
    """Upsert materialized `changes` that have one row per key, all in the `touched` partitions.

    Behaves like `merge_into`, but rows for new partitions are written directly, without ranking or
    staging, since there is no existing data to conflict with or lose. Each row is shuffled at most
    once.
    """
    existing_partitions = table.stored_among(touched)
    in_existing_partition = table.falls_into(existing_partitions)
    if existing_partitions:
        upserts = changes.filter(in_existing_partition)
        merge_into(
            table, upserts, key, order, touched=existing_partitions, distinct_keys=True
        )
    if touched - existing_partitions:
        table.overwrite_partitions(changes.filter(~in_existing_partition))
