"""Column expressions for documents, and helpers that add result columns without colliding with input column names."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.structs import make_struct

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_SURROGATE_ID = 1 << 62


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all words from a text, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that results are independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Return `doc_id` or, if it is null, a surrogate id that is hashed from the text and sorts after real ids."""
    surrogate_id = (
        F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2) + MIN_SURROGATE_ID
    )
    return F.coalesce(F.col("doc_id").cast("bigint"), surrogate_id)


def row_key() -> dict[str, Column]:
    """Return the key for joining results back to rows: `doc`, plus a text hash `version` to disambiguate duplicate ids."""
    return {"doc": document_key(), "version": F.xxhash64(text_or_empty())}


def array_sum(values: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def unique_column_name(docs: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `docs`."""
    existing_names = {name.lower() for name in docs.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add an expensive struct's fields as columns. Using `explode` stops filter pushdown from duplicating the expression."""
    temp_col = unique_column_name(docs, "fields")
    struct_df = docs.select("*", F.explode(F.array(struct_expr)).alias(temp_col))
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_lookup(
    docs: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join `lookup_df` and add the columns that `derive_columns` computes from the matching row.

    The row is passed as a struct, which is null if there is no match. `join_keys` maps the columns of a unique key of
    `lookup_df` to the corresponding expressions on `docs`. The join is null-safe.
    """
    left_key, right_key, match_col = (
        unique_column_name(docs, base_name)
        for base_name in ("wanted", "offered", "found")
    )
    keyed_lookup = lookup_df.select(
        F.struct(*join_keys).alias(right_key), F.struct("*").alias(match_col)
    )
    joined = docs.withColumn(left_key, make_struct(**join_keys)).join(
        keyed_lookup, F.col(left_key) == F.col(right_key), "left"
    )
    return joined.withColumns(derive_columns(F.col(match_col))).drop(
        left_key, right_key, match_col
    )
