"""Find the few duplicate keys in a very large key set, with one shuffle of narrow rows and no task skew.

Keys are pre-aggregated per batch. The row with a key's smallest document is its representative: only that row carries
the occurrence count and is partitioned by key alone. The key's other rows are already known to be duplicates, so they
get weight 0 and are salted by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.arrays import iter_rows, find_runs
from tickerloom.operators.joins import clear_output_partitioning, join_skewed
from tickerloom.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

COUNT_BATCH_ROWS = 1 << 19

Occurrences = tuple[np.ndarray, np.ndarray]


def find_duplicate_keys(
    texts: DataFrame, extract_keys: Callable[[Iterator[tuple]], Iterable[Occurrences]]
) -> DataFrame:
    """Return each duplicate `key` with every `doc` that contains it, its `total` count and its `first` document.

    `extract_keys` maps rows of `texts` to pairs of arrays: 64-bit keys and their documents. It receives each partition
    in sorted order, so a task retried after executor loss picks the same representative rows.
    """
    partial_counts = texts.sortWithinPartitions(texts.columns).mapInArrow(
        lambda batches: _count_occurrences(extract_keys(iter_rows(batches))),
        "key bigint, doc bigint, weight int",
    )
    salted_window = Window.partitionBy(
        "key", F.when(F.col("weight") == 0, F.col("doc"))
    )
    counts = partial_counts.withColumns(
        {
            "total": F.sum("weight").over(salted_window),
            "first": F.min("doc").over(salted_window),
        }
    )
    duplicates = _checkpoint_and_clean_shuffle(counts.where("total <> 1"))
    totals = duplicates.where("weight > 1").select("key", "total", "first").distinct()
    salted_rows = join_skewed(
        duplicates.where("weight = 0").select("key", "doc"), totals, "key"
    )
    return (
        duplicates.where("weight > 0")
        .drop("weight")
        .unionByName(clear_output_partitioning(salted_rows))
    )


def _checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and delete its shuffle files, which would otherwise use disk space until garbage collection."""
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies()
    return checkpointed


def _count_occurrences(occurrences: Iterable[Occurrences]) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for keys, docs in occurrences:
        buffer.append((keys.view(np.int64), docs))
        n_rows += len(keys)
        if n_rows >= COUNT_BATCH_ROWS:
            yield _count_batch(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield _count_batch(buffer)


def _count_batch(occurrences: list[Occurrences]) -> pa.RecordBatch:
    keys, docs = (np.concatenate(arrays) for arrays in zip(*occurrences))
    order = np.lexsort((docs, keys))
    run_starts, counts = find_runs(keys[order])
    weights = np.zeros(len(keys), np.int32)
    weights[order[run_starts]] = counts
    # Keep rows in document order, which gives the best shuffle compression.
    distinct_idx = np.sort(order[find_runs(keys[order], docs[order])[0]])
    return pa.record_batch(
        {
            "key": keys[distinct_idx],
            "doc": docs[distinct_idx],
            "weight": weights[distinct_idx],
        }
    )
