"""Null-safe joins, bitmap pre-filtering and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    last,
    lit,
    max_by,
    pmod,
    shiftright,
    unix_micros,
    when,
    xxhash64,
)

from chartlake.functions.times import MICROS_PER_MINUTE, period_start

_TIMELINE_PERIOD = 10 * MICROS_PER_MINUTE
# Bitmap size for `split_by_key_bitmap`, in 64-bit words. Caps the broadcast size for any input.
_BITMAP_WORDS = 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join that treats null keys as equal, as `groupBy` does."""
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def split_by_key_bitmap(
    df: DataFrame, lookup_keys: DataFrame, *key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `lookup_keys` and rows whose key definitely is not.

    Membership is tested against a fixed-size broadcast bitmap (a single-hash Bloom filter), so only
    the first result needs to be shuffled for a join. Above roughly 60 million keys the bitmap
    saturates and most rows pass, which affects performance but not correctness. The key columns
    must have the same types in both DataFrames.
    """
    key_hash = xxhash64(*key)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_set = coalesce("_bits", lit(0)).bitwiseAND(mask) != 0
    return probed.filter(is_set).select(*df.columns), probed.filter(~is_set).select(
        *df.columns
    )


def match_as_of(
    queries: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_column: str,
    value: Column,
    priority: Column,
    forward: bool = False,
) -> DataFrame:
    """Return the as-of event's `value` as `match` for each distinct key and timestamp in `queries`.

    Matches the key's latest event at or before the timestamp or, with `forward`, its earliest event
    at or after it. Ties go to the highest `priority`. `match` is null if no event qualifies.

    To avoid a range join, queries and events are unioned into a timeline with one row per key and
    timestamp, then bucketed into ten-minute periods. The window over an entire key only processes
    one row per period.
    """
    event_rows = events.select(
        *key, time_column, value.alias("match"), priority.alias("_priority")
    )
    query_rows = queries.select(*key, time_column, lit(True).alias("_asked"))
    micros = -unix_micros(time_column) if forward else unix_micros(time_column)
    has_query = F.max("_asked").alias("_asked")
    timeline = (
        event_rows.unionByName(query_rows, allowMissingColumns=True)
        .groupBy(*key, time_column)
        .agg(max_by("match", "_priority").alias("match"), has_query)
        .withColumns({"_at": micros, "_period": period_start(micros, _TIMELINE_PERIOD)})
    )
    last_match = last("match", ignorenulls=True)
    prior_periods_window = Window.partitionBy(*key).orderBy("_period")
    prior_periods_window = prior_periods_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_matches = (
        timeline.groupBy(*key, "_period")
        .agg(
            max_by("match", when(isnotnull("match"), col("_at"))).alias("match"),
            has_query,
        )
        .withColumn("_carried", last_match.over(prior_periods_window))
        .filter("_asked")
        .select(*key, "_period", "_carried")
    )
    period_window = Window.partitionBy(*key, "_period").orderBy("_at")
    return (
        timeline.withColumn("match", last_match.over(period_window))
        .filter("_asked")
        .join(prior_matches, [*key, "_period"])
        .select(*key, time_column, coalesce("match", "_carried").alias("match"))
    )
