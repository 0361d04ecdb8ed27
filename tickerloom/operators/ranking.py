"""Exact ranking within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.joins import join_null_safe
from tickerloom.session import materialize


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Add `rows_before`, the number of preceding rows in the group, and `group_rows`, the group's size.

    `order_by` must be unique within a group. Each row counts as `weight` rows.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned evenly, each
    partition is numbered independently, and only the per-partition totals pass through the group's window.
    The partitions are materialised because their bounds are sampled and would differ if recomputed.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice", f"bigint({weight}) AS _weight"
        )
    )
    partition_key = [*group_by, "_slice"]
    group_window = Window.partitionBy(*group_by)
    offsets = (
        partitioned.groupBy(*partition_key)
        .agg(F.sum("_weight").alias("_total"))
        .select(
            *partition_key,
            (
                F.sum("_total").over(group_window.orderBy("_slice")) - F.col("_total")
            ).alias("_offset"),
            F.sum("_total").over(group_window).alias("group_rows"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = partitioned.withColumn("_running", F.sum("_weight").over(running_window))
    return join_null_safe(numbered, offsets, partition_key).selectExpr(
        *df.columns, "_offset + _running - _weight AS rows_before", "group_rows"
    )
