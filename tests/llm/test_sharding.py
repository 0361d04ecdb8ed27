import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted_records,
    with_conflicting_columns,
)
from tickerloom.llm.reports import shard_assignment
from tickerloom.llm.sharding import assign_shards, write_shards


def brute_force_shards(rows, max_bytes, prefix=""):
    """Map doc_id to shard ID by recursively splitting (doc_id, hash bits, size) rows on their hash prefix."""
    if sum(size for _, _, size in rows) <= max_bytes or len(rows) == 1:
        return {doc_id: int(f"1{prefix}", 2) for doc_id, _, _ in rows}
    halves = (
        brute_force_shards(
            [row for row in rows if row[1].startswith(prefix + bit)],
            max_bytes,
            prefix + bit,
        )
        for bit in "01"
    )
    return next(halves) | next(halves)


def test_shard_assignment_matches_brute_force(spark, many_tasks):
    rng = random.Random(1)
    sizes = [rng.choice([0, 3, 20, 20, 20, 20, 20, 300]) for _ in range(400)] + [
        500,
        501,
        40_000,
    ]
    docs_df = documents(
        spark, [(doc_id, "é" * size) for doc_id, size in enumerate(sizes)]
    )
    hash_bits = F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0")
    result = collect_sorted_records(
        assign_shards(docs_df, 1000).withColumn("bits", hash_bits)
    )
    hashed_rows = [
        (row["doc_id"], row["bits"], 2 * size)
        for row, size in zip(result, sizes, strict=True)
    ]
    assert {row["doc_id"]: row["shard_id"] for row in result} == brute_force_shards(
        hashed_rows, 1000
    )
    bytes_by_shard = Counter()
    for row in result:
        bytes_by_shard[row["shard_id"]] += row["n_bytes"]
    for row in result:
        assert (
            row["shard_bytes"] == bytes_by_shard[row["shard_id"]]
            and row["shard_depth"] == row["shard_id"].bit_length() - 1
        )
        assert row["shard_bytes"] <= 1000 or row["shard_rows"] == 1


def test_adding_documents_only_splits_existing_shards(spark):
    rows = [(doc_id, "the same text") for doc_id in range(300)]
    before, after = (
        collect_sorted_records(assign_shards(documents(spark, rows[:count]), 250))
        for count in (250, 300)
    )
    for old, new in zip(before, after):
        assert bin(new["shard_id"]).startswith(bin(old["shard_id"]))


def test_handles_duplicates_nulls_and_conflicting_columns(spark):
    rows = [(1, "repeated")] * 3 + [(2, None), (None, "no id here"), (None, "nor here")]
    result = collect_sorted_records(
        assign_shards(with_conflicting_columns(documents(spark, rows)), 10)
    )
    assert [(row["shard_bytes"], row["shard_rows"]) for row in result[:3]] == [
        (24, 3)
    ] * 3
    assert len(result) == 6 and all(row["shard_bytes"] <= 10 for row in result[3:])
    assert_conflicting_columns_preserved(result)


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, [(doc_id, "x" * 50) for doc_id in range(60)]), 500
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    partition_dirs = [
        file.parent.name for file in (tmp_path / "shards").glob("*/*.parquet")
    ]
    assert sorted(partition_dirs) == sorted(
        {f"shard_id={row['shard_id']}" for row in collect_sorted_records(sharded_df)}
    )
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 60


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, [])).count() == 0


def test_small_corpus_fits_in_one_shard(spark, small_dir):
    result = collect_sorted_records(shard_assignment(spark, small_dir))
    assert {(row["shard_id"], row["shard_rows"]) for row in result} == {
        (1, len(result))
    }


def test_row_order_within_shard_is_deterministic_and_spreads_out_duplicates(
    spark, tmp_path
):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(200)] * 3
    row_orders = []
    for num_partitions in (2, 5):
        output_dir = str(tmp_path / f"from_{num_partitions}")
        write_shards(assign_shards(documents(spark, rows, num_partitions)), output_dir)
        row_orders.append(
            [row.doc_id for row in spark.read.parquet(output_dir).collect()]
        )
    first, second = row_orders
    assert first == second and sorted(first) == sorted(doc_id for doc_id, _ in rows)
    assert sum(doc_id == next_id for doc_id, next_id in zip(first, first[1:])) < 20
