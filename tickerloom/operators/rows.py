"""DataFrame helpers for top-N selection, unions and repartitioning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `place`.

    Spark applies the limit in every task before the shuffle, so a hot key sends at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {n}")


def first_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row according to `order_by`."""
    return top_n_per_key(df, key, order_by, 1).drop("place")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_column_no_pushdown(df: DataFrame, name: str, expensive_sql: str) -> DataFrame:
    """Add a column that is computed once per row.

    After `withColumn`, Catalyst inlines the expression into each filter that it pushes down. Wrapping it in a
    generator blocks that predicate pushdown.
    """
    return df.selectExpr("*", f"explode(array({expensive_sql})) AS {name}")


def spread(df: DataFrame, partition_by: str) -> DataFrame:
    """Repartition an input with fewer partitions than cores, so that expensive per-row work uses all cores.

    A large input already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_by)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
