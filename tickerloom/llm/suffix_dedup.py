"""Exact substring deduplication using a distributed suffix sort.

A *window* is a suffix truncated to the minimum duplicate length. Equal windows are adjacent in the suffix array, but
sorting every window would shuffle about a hundred times the corpus size. The array is therefore built in buckets, and
only where duplicates are possible:

1. A window's *anchor* (minimizer) is its substring of a fixed, shorter length with the smallest hash. Equal windows
   have equal anchors, and long runs of consecutive windows share one. Only anchor hashes are shuffled and counted.
2. For each duplicate anchor, the *snippet* of text covering its run of windows is shuffled to the anchor's bucket.
3. Each bucket's suffixes are sorted (`suffix_sort`), and all but the first occurrence of a window are duplicates.

A *hot* anchor is split across buckets to avoid skew. Its snippets are emitted once per task, and their windows are
partitioned by a hash of nearly all their bytes, which bounds the distinct windows per bucket for any corpus size.
Hashes are used only for partitioning and sorting; every removal is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.structs import let, alias_columns
from tickerloom.llm.arrays import expand_counts, iter_rows, find_runs
from tickerloom.llm.columns import document_key, row_key, text_or_empty, with_lookup
from tickerloom.llm.recurring import Occurrences, find_duplicate_keys
from tickerloom.llm.suffix_sort import PrefixHashes, sort_suffixes
from tickerloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_BYTES = 1 << 16
POSITION_MASK = np.uint64((1 << 24) - 1)
# Maximum windows per sub-run of a hot anchor. Windows in the same bucket then differ in at most two bytes.
HOT_KEY_RUN_LENGTH = 3
MAX_CACHED_SNIPPETS = 150_000

RANGE_SCHEMA = "doc bigint, version bigint, start bigint, end bigint"
SNIPPET_SCHEMA = f"bucket bigint, {RANGE_SCHEMA}, snippet binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, hot_key_threshold: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also starts earlier in the corpus.

    Earlier means a smaller `doc_id`, or a smaller offset in the same text. Matches may overlap, never cross
    documents, and are evaluated on the original input. An anchor that occurs more than `hot_key_threshold` times is
    treated as a hot key, which affects partitioning but not the result.

    Adds `removed`, the merged removed ranges as end-exclusive (start, end) UTF-8 byte offsets, and `kept`, the
    remaining bytes; a range may split a multi-byte character. Nothing is removed from null, empty or short texts.
    Rows with the same id and text count as one document and get the same result. Null ids sort last, and different
    texts with the same id are ordered by hash.
    """
    if not HOT_KEY_RUN_LENGTH <= min_bytes <= BLOCK_BYTES:
        raise ValueError(
            f"min_bytes must lie between {HOT_KEY_RUN_LENGTH} and {BLOCK_BYTES}"
        )
    texts = docs.select("doc_id", "text")
    content_columns = [
        *alias_columns(row_key()),
        text_or_empty().cast("binary").alias("data"),
    ]
    join_key = {"doc": document_key()}

    anchors = find_duplicate_keys(
        texts.select(*content_columns), lambda rows: _extract_anchors(rows, min_bytes)
    )
    anchors_by_doc = anchors.groupBy("doc").agg(
        F.collect_list(F.when(F.col("total") <= hot_key_threshold, F.col("key"))).alias(
            "plain"
        ),
        F.collect_list(F.when(F.col("total") > hot_key_threshold, F.col("key"))).alias(
            "crowded"
        ),
    )
    # A task's output depends on its row order, so sort to keep retries deterministic.
    snippets = (
        with_lookup(
            texts,
            anchors_by_doc,
            join_key,
            lambda matched: {"plain": matched.plain, "crowded": matched.crowded},
        )
        .select(*content_columns, "plain", "crowded")
        .sortWithinPartitions("doc", "version")
        .mapInArrow(
            lambda batches: _extract_snippets(batches, min_bytes), SNIPPET_SCHEMA
        )
    )
    duplicate_ranges = (
        snippets.repartition("bucket")
        .sortWithinPartitions("bucket", "doc", "version", "start")
        .mapInArrow(
            lambda batches: _find_duplicate_ranges(batches, min_bytes), RANGE_SCHEMA
        )
    )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        removed = F.coalesce(
            F.try_element_at(matched.runs_by_version, row_key()["version"]), F.array()
        )
        return {"removed": removed, "kept": let(removed, _remove_byte_ranges)}

    # Both lookups partition the documents the same way, so Spark shuffles the texts only once.
    return with_lookup(
        docs, _merge_ranges(duplicate_ranges), join_key, build_output_columns
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges and return a map from version to ranges for each `doc`."""
    range_window = Window.partitionBy("doc", "version").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.repartition("doc")
        .withColumn("after_gap", F.col("start") > previous_max_end)
        .groupBy("doc", "version", "start", "end")
        .agg(F.bool_or("after_gap").alias("after_gap"))
        .withColumn("run", F.count_if("after_gap").over(range_window))
        .groupBy("doc", "version", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "range"
            )
        )
        .groupBy("doc", "version")
        .agg(F.sort_array(F.collect_list("range")).alias("runs"))
        .groupBy("doc")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("version", "runs"))).alias(
                "runs_by_version"
            )
        )
    )


def _remove_byte_ranges(runs: Column) -> Column:
    def extract_remaining_segments(data: Column) -> Column:
        starts = F.array_prepend(runs["end"], 0)
        ends = F.array_append(runs["start"], F.length(data).cast("bigint"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    # Casting between binary and string preserves the bytes, and only strings can be concatenated in linear time.
    return F.array_join(
        let(text_or_empty().cast("binary"), extract_remaining_segments), ""
    ).cast("binary")


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows in a block: start offset (`first`), window `count`, and shared `pivot` and `key`."""

    first: np.ndarray
    count: np.ndarray
    pivot: np.ndarray
    key: np.ndarray

    def where(self, selector: np.ndarray) -> _WindowRuns:
        return _WindowRuns(*(column[selector] for column in self))

    def followed_by(self, other: _WindowRuns) -> _WindowRuns:
        return _WindowRuns(*map(np.concatenate, zip(self, other)))

    def joined(self) -> _WindowRuns:
        """Return the same windows with contiguous runs merged."""
        sorted_runs = self.where(np.argsort(self.first))
        group_starts, _ = find_runs(
            sorted_runs.first + sorted_runs.count - np.cumsum(sorted_runs.count)
        )
        return sorted_runs.where(group_starts)._replace(
            count=np.add.reduceat(sorted_runs.count, group_starts)
        )


class _Block:
    """Concatenated (doc, version, offset, bytes) document chunks, whose windows are grouped into runs by anchor."""

    def __init__(self, chunks: list[tuple], window_size: int) -> None:
        docs, versions, offsets, texts = zip(*chunks)
        lengths = np.array([len(text) for text in texts])
        self.window = window_size
        self.data = b"".join(texts)
        self._docs = np.array(docs, np.int64)
        self._versions = np.array(versions, np.int64)
        self._ends = np.cumsum(lengths)
        self._shifts = np.array(offsets) - (self._ends - lengths)
        self._hashes = PrefixHashes(np.frombuffer(self.data, np.uint8))

    def anchored_runs(self) -> _WindowRuns:
        """Group windows into runs that share an anchor, keyed by its hash. Windows spanning chunks are excluded."""
        anchor_bytes = max(1, self.window // 3)
        hashes = self._hashes.sliding(anchor_bytes)
        sort_keys = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        pivots = (
            _sliding_minimum(sort_keys, self.window - anchor_bytes + 1) & POSITION_MASK
        ).view(np.int64)
        for end in self._ends[:-1]:
            pivots[end - self.window + 1 : end] = -1
        first, count = find_runs(pivots)
        return _WindowRuns(
            first, count, pivots[first], hashes[pivots[first]].view(np.int64)
        ).where(pivots[first] >= 0)

    def subdivide(self, runs: _WindowRuns) -> _WindowRuns:
        """Split runs into sub-runs by distance from the anchor, keyed by a hash of the bytes their windows share."""
        run_ids, offsets = expand_counts(runs.count)
        starts = runs.first[run_ids] + offsets
        shared_starts = starts + (runs.pivot[run_ids] - starts) % HOT_KEY_RUN_LENGTH
        first, count = find_runs(run_ids, shared_starts)
        keys = self._hashes.at(
            shared_starts[first], self.window - HOT_KEY_RUN_LENGTH + 1
        )
        return _WindowRuns(
            starts[first], count, shared_starts[first], keys.view(np.int64)
        )

    def ranges(self, runs: _WindowRuns) -> dict[str, np.ndarray]:
        """Return the document, version and byte range of each run."""
        chunk_ids = np.searchsorted(self._ends, runs.first, side="right")
        starts = runs.first + self._shifts[chunk_ids]
        ends = starts + runs.count + self.window - 1
        return {
            "doc": self._docs[chunk_ids],
            "version": self._versions[chunk_ids],
            "start": starts,
            "end": ends,
        }

    def snippets(self, runs: _WindowRuns) -> list[bytes]:
        ends = runs.first + runs.count + self.window - 1
        return [
            self.data[start:end]
            for start, end in zip(runs.first.tolist(), ends.tolist())
        ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _pack_blocks(
    rows: Iterable[tuple], window_size: int
) -> Iterator[tuple[_Block, list[list]]]:
    """Pack rows of (doc, version, bytes, *extras) into blocks, yielding each block with the extras of its chunks.

    Chunks of a long text overlap so that every window is contained in exactly one chunk.
    """
    chunks, extras, size = [], [], 0
    for doc, version, data, *extra in rows:
        for offset in range(0, len(data) - window_size + 1, BLOCK_BYTES):
            text = data[offset : offset + BLOCK_BYTES + window_size - 1]
            chunks.append((doc, version, offset, text))
            extras.append(extra)
            size += len(text)
            if size >= BLOCK_BYTES:
                yield _Block(chunks, window_size), extras
                chunks, extras, size = [], [], 0
    if chunks:
        yield _Block(chunks, window_size), extras


def _extract_anchors(rows: Iterable[tuple], window_size: int) -> Iterator[Occurrences]:
    for block, _ in _pack_blocks(rows, window_size):
        runs = block.anchored_runs()
        yield runs.key, block.ranges(runs)["doc"]


def _extract_snippets(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield snippets for duplicate anchors. Hot-key snippets this task emitted for an earlier position are null."""
    rows = (
        (*content, frozenset(regular_keys), frozenset(hot_keys))
        for *content, regular_keys, hot_keys in iter_rows(batches)
        if regular_keys or hot_keys
    )
    first_seen: dict[bytes, tuple] = {}
    for block, anchor_keys in _pack_blocks(rows, window_size):
        runs = block.anchored_runs()
        regular_runs, hot_runs = (
            runs.where(_isin_any_set(runs.key, key_sets))
            for key_sets in zip(*anchor_keys)
        )
        new_runs, seen_runs = _split_new_and_seen_runs(block, hot_runs, first_seen)
        new_subruns, seen_subruns = _split_new_and_seen_runs(
            block, block.subdivide(new_runs), first_seen
        )
        candidates = regular_runs.followed_by(new_subruns)
        texts = pa.array(block.snippets(candidates), pa.binary())
        yield pa.record_batch(
            {"bucket": candidates.key, **block.ranges(candidates), "snippet": texts}
        )
        duplicates = block.ranges(seen_runs.followed_by(seen_subruns).joined())
        yield pa.record_batch(
            {
                "bucket": duplicates["doc"],
                **duplicates,
                "snippet": pa.nulls(len(duplicates["doc"]), pa.binary()),
            }
        )


def _split_new_and_seen_runs(
    block: _Block, runs: _WindowRuns, first_seen: dict[bytes, tuple]
) -> tuple[_WindowRuns, _WindowRuns]:
    """Split runs by whether `first_seen` has their snippet at an earlier position, and cache new snippets in it."""
    if len(first_seen) > MAX_CACHED_SNIPPETS:
        first_seen.clear()
    occurrences = zip(
        block.snippets(runs),
        zip(*(column.tolist() for column in block.ranges(runs).values())),
    )
    is_duplicate = np.array(
        [
            first_seen.setdefault(text, position) < position
            for text, position in occurrences
        ],
        bool,
    )
    return runs.where(~is_duplicate), runs.where(is_duplicate)


def _isin_any_set(keys: np.ndarray, key_sets: Iterable[frozenset[int]]) -> np.ndarray:
    distinct_keys = set(keys.tolist())
    return np.isin(
        keys,
        np.array(
            [key for key_set in key_sets for key in distinct_keys & key_set], np.int64
        ),
    )


def _find_duplicate_ranges(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate byte ranges in snippets that are sorted by bucket and position.

    A bucket may span batches. Only its snippets that contain a first occurrence are carried over.
    """
    range_columns = ["doc", "version", "start", "end"]
    carryover = []
    for batch in batches:
        yield batch.filter(batch["snippet"].is_null()).select(range_columns)
        rows = pa.concat_batches(
            [*carryover, batch.filter(batch["snippet"].is_valid())]
        )
        if not rows.num_rows:
            continue
        bucket, doc, version, start, end = (
            rows[name].to_numpy() for name in ("bucket", *range_columns)
        )
        # A document that appears twice in the input must not count as a duplicate of itself.
        distinct, _ = find_runs(bucket, doc, version, start)
        rows, bucket, start, end = (
            rows.take(distinct),
            bucket[distinct],
            start[distinct],
            end[distinct],
        )
        data = np.frombuffer(b"".join(rows["snippet"].to_pylist()), np.uint8)
        snippet_ids, offsets, counts = _find_duplicate_windows(
            data, end - start, bucket, window_size
        )
        starts = start[snippet_ids] + offsets
        doc_keys = rows.select(["doc", "version"]).take(snippet_ids)
        yield pa.record_batch(
            [*doc_keys.columns, starts, starts + counts + window_size - 1],
            names=range_columns,
        )
        has_first_occurrence = (
            np.bincount(snippet_ids, counts, len(bucket))
            < end - start - window_size + 1
        )
        carryover = [rows.filter(has_first_occurrence & (bucket == bucket[-1]))]


def _find_duplicate_windows(
    data: np.ndarray, lengths: np.ndarray, bucket: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the snippet index, offset and count of each run of windows that duplicate earlier ones in their bucket.

    The first sort compares whole snippets, which finds duplicate snippets in a few comparisons. The second sorts
    every window of the remaining snippets, in buckets that still have more than one.
    """
    snippet_starts = np.cumsum(lengths) - lengths
    window_counts = lengths - window_size + 1
    group_ids, _ = expand_counts(find_runs(bucket)[1])
    is_duplicate_snippet = _flag_duplicate_suffixes(
        data, snippet_starts, lengths, group_ids
    )

    has_multiple_snippets = np.bincount(group_ids[~is_duplicate_snippet])[group_ids] > 1
    snippet_ids, offsets = expand_counts(
        np.where(has_multiple_snippets & ~is_duplicate_snippet, window_counts, 0)
    )
    starts = snippet_starts[snippet_ids] + offsets
    prefix_buckets = (
        group_ids[snippet_ids] << 16
        | data[starts].astype(np.int64) << 8
        | data[starts + 1]
    )
    is_duplicate_window = _flag_duplicate_suffixes(
        data, starts, np.full(len(starts), window_size), prefix_buckets
    )
    first, counts = find_runs(snippet_ids, is_duplicate_window)
    first, counts = (
        first[is_duplicate_window[first]],
        counts[is_duplicate_window[first]],
    )

    duplicate_snippet_ids = np.flatnonzero(is_duplicate_snippet)
    return (
        np.concatenate([duplicate_snippet_ids, snippet_ids[first]]),
        np.concatenate([np.zeros_like(duplicate_snippet_ids), offsets[first]]),
        np.concatenate([window_counts[duplicate_snippet_ids], counts]),
    )


def _flag_duplicate_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    order, lcp_array = sort_suffixes(data, starts, lengths, buckets)
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = lcp_array == lengths[order]
    return is_duplicate
