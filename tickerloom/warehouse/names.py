"""Spark SQL temporary views that stay in sync with their tables.

A DataFrame, and therefore any view of it, is pinned to the files it was created from. Views are recreated whenever
this process commits a new version of their table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Maps session -> view name -> (source table location, function that returns the view's DataFrame).
_views: dict[SparkSession, dict[str, tuple[str, Callable[[], DataFrame]]]] = {}


def register_view(
    spark: SparkSession, name: str, location: str, read_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Register `read_fn()` as a temp view, refreshed on writes to the table at `location`; return its current rows."""
    _views.setdefault(spark, {})[name] = (location, read_fn)
    df = read_fn()
    df.createOrReplaceTempView(name)
    return df


def refresh_views(spark: SparkSession, location: str) -> None:
    """Refresh the views registered on the table at `location`."""
    for name, (source_location, read_fn) in list(_views.get(spark, {}).items()):
        if source_location == location:
            read_fn().createOrReplaceTempView(name)
