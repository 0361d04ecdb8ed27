"""Null-safe, skew-aware, broadcast and as-of joins, and Bloom filter pruning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.session import materialize

MAX_BROADCAST_ROWS = 1_000_000
BLOOM_FILTER_WORDS = 500_000


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `join_keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def join_skewed(
    rows: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be arbitrarily skewed, with a `lookup` that has few rows per key.

    Adaptive query execution splits a hot key across tasks, but only if both join sides come directly from a shuffle.
    A lookup grouped by the join key does not: Spark reuses its partitioning, and the hot key stays in one task. The
    lookup is therefore reshuffled, unless Spark finds it small enough to broadcast. For the same reason, call
    `clear_output_partitioning` on the result before grouping it by the join key.
    """
    return rows.join(clear_output_partitioning(lookup), on, how)


def clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Pass rows through a no-op generator so that Spark ignores their partitioning when planning downstream steps."""
    return rows.selectExpr("inline(array(struct(*)))")


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialise and count a narrow DataFrame, then hint a broadcast join, or a sort-merge join above `max_rows`.

    Otherwise Spark learns the size of an aggregate only after it has started shuffling the other side of the join.
    """
    rows = materialize(rows)
    return with_join_hint(rows, rows.count(), max_rows)


def with_join_hint(
    rows: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame with a known `row_count`, or a sort-merge join above `max_rows`."""
    return rows.hint("broadcast" if row_count <= max_rows else "merge")


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose string `join_keys` may occur in `build_side`, to reduce the shuffle of a later exact join.

    Each key in `build_side` sets three bits in one of `BLOOM_FILTER_WORDS` words. Only these words are broadcast,
    regardless of the number of keys. There are no false negatives, but more keys raise the false positive rate.
    """
    key_hash = f"xxhash64({', '.join(f'string({name})' for name in join_keys)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {BLOOM_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    bloom_filter = build_side.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND (_bits | {mask}) = _bits"),
        "left_semi",
    )


def join_calendar(
    rows: DataFrame, daily_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on `date` with a table that has a fixed number of narrow rows per day.

    The table's size depends on the date range, not the data volume, so it is broadcast. Shuffling `rows` by date
    instead would concentrate them in a few hundred keys and lose their partitioning by symbol.
    """
    return rows.join(F.broadcast(daily_lookup), "date", how)


def join_as_of(
    left: DataFrame, right: DataFrame, by: str = "symbol", forward: bool = False
) -> DataFrame:
    """Join each left row to the latest right row on or before its `date`. Unmatched rows get nulls.

    With `forward`, match the earliest right row on or after that date. Both sides are unioned into one sorted timeline
    per key, which takes one shuffle and generates no candidate pairs. Reduce the inputs to one row per key and day
    first, so that the date range bounds each window partition.
    """
    value_columns = [name for name in right.columns if name not in (by, "date")]
    timeline = left.unionByName(
        right.select(by, "date", F.struct(*value_columns).alias("_offer")),
        allowMissingColumns=True,
    )
    as_of_window = (
        Window.partitionBy(by)
        .orderBy(F.desc("date") if forward else F.asc("date"), F.isnull("_offer"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_match", F.last("_offer", ignorenulls=True).over(as_of_window)
        )
        .where("_offer IS NULL")
        .select(*left.columns, "_match.*")
    )
