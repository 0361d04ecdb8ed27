"""Assign documents to size-bounded shards using extendible hashing.

A bucket is the set of documents that share a hash prefix. Starting from a single bucket, only those over the byte
limit are split on the next bit. Shard assignment is therefore independent of row order and partitioning, and when the
corpus grows, shards that still fit keep their documents and their ids.

The directory maps a hash prefix to its shard. The depth of its first page is derived from the corpus size. Slots that
still overflow get additional pages, so that a few huge documents do not double the whole directory.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.columns import unique_column_name, text_or_empty, with_lookup
from tickerloom.operators.joins import broadcast_if_small, join_skewed
from tickerloom.session import materialize

HASH_BITS = 62
PAGE_BITS = 8
SHARD_FIELDS = ("shard_id", "shard_depth", "shard_bytes", "shard_rows")


def assign_shards(docs: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Assign every row to a shard holding at most `max_bytes` of UTF-8 text.

    Adds `n_bytes`, `shard_id` (the shard's hash prefix with a leading 1 bit), `shard_depth` (the prefix length in
    bits), and the per-shard totals `shard_bytes` and `shard_rows`.

    The hash covers id and text, either of which may be null, so duplicates with different ids are distributed like any
    other documents. Rows with the same id and text cannot be split. If they, or a single text, exceed the limit, they
    get a dedicated shard; only such shards can be oversized.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    row_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    with_size = docs.withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("bigint")
    )
    shard_col = unique_column_name(docs, "shard")
    sharded = with_size.withColumn(shard_col, F.lit(None))
    for depth, page in _build_shard_directory(
        materialize(with_size.select(row_hash.alias("hash"), "n_bytes")), max_bytes
    ):
        join_key = {"slot": _leading_bits(row_hash, depth)}
        sharded = with_lookup(
            sharded,
            page,
            join_key,
            lambda lookup: {shard_col: F.coalesce(F.col(shard_col), lookup.shard)},
        )
    return sharded.withColumns(
        {field: F.col(shard_col)[field] for field in SHARD_FIELDS}
    ).drop(shard_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, with one Parquet file per `shard_id=N` partition.

    Rows within a file are in a deterministic pseudo-random order. Each copy of a document gets its own sort key, so
    that copies are not read consecutively during training.
    """
    copy_number_col = unique_column_name(sharded, "repeat")
    ordered = (
        sharded.repartition("shard_id")
        .withColumn(
            copy_number_col,
            F.row_number().over(
                Window.partitionBy("shard_id", "doc_id").orderBy("text")
            ),
        )
        .sortWithinPartitions("shard_id", F.xxhash64("doc_id", copy_number_col))
        .drop(copy_number_col)
    )
    ordered.write.partitionBy("shard_id").parquet(path)


def _leading_bits(row_hash: Column, depth: int) -> Column:
    return F.shiftright(row_hash, HASH_BITS - depth)


def _build_shard_directory(
    df: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (depth, page) for each directory page, where depth is the number of hash bits that index the page."""
    total_bytes = df.agg(F.sum("n_bytes")).first()[0] or 0
    min_depth = 0
    depth = (total_bytes // max_bytes).bit_length() + 1
    while True:
        page = broadcast_if_small(
            _build_directory_page(df, min_depth, depth, max_bytes)
        )
        yield depth, page
        overflow_slots = page.where("shard IS NULL")
        if overflow_slots.isEmpty():
            return
        df = materialize(
            df.join(
                overflow_slots,
                _leading_bits(F.col("hash"), depth) == F.col("slot"),
                "left_semi",
            )
        )
        min_depth = depth + 1
        depth = min(depth + PAGE_BITS, HASH_BITS)


def _build_directory_page(
    df: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each non-empty `slot` of `depth` bits to its `shard`: its shallowest bucket that needs no split, or null.

    Bucket totals at every depth are rolled up from the slots, so one pass over the rows resolves many splits.
    """
    slots = df.groupBy(_leading_bits(F.col("hash"), depth).alias("slot")).agg(
        F.sum("n_bytes").alias("bytes"),
        F.count("*").alias("rows"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    ancestors = slots.withColumn(
        "shard_depth", F.explode(F.sequence(F.lit(min_depth), F.lit(depth)))
    ).withColumn(
        "shard_id", F.expr(f"shiftright(slot + {1 << depth}L, {depth} - shard_depth)")
    )
    valid_shards = (
        ancestors.groupBy("shard_id", "shard_depth")
        .agg(
            F.sum("bytes").alias("shard_bytes"),
            F.sum("rows").alias("shard_rows"),
            (F.min("lowest") == F.max("highest")).alias("indivisible"),
        )
        .where((F.col("shard_bytes") <= max_bytes) | F.col("indivisible"))
        .select("shard_id", F.struct(*SHARD_FIELDS).alias("shard"))
    )
    return (
        join_skewed(ancestors, valid_shards, "shard_id", "left")
        .groupBy("slot")
        .agg(F.min("shard").alias("shard"))
    )
