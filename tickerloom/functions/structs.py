"""Helpers for building structs and binding intermediate values in column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in `select` or `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: Column) -> Column:
    """Build a struct column from named fields."""
    return F.struct(*alias_columns(fields))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Without this binding, Spark would re-evaluate `value` for every element when it is used inside a lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
