"""Detect benchmark contamination in a corpus using approximate string matching.

An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, any match contains at least one
segment unchanged. An Aho-Corasick automaton finds all segments in one pass over a text, and the region around each hit
is verified with the bit-parallel edit distance of Myers ("A fast bit-vector algorithm for approximate string matching
based on dynamic programming", 1999). Edits are counted in words, ignoring case, punctuation and whitespace.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.structs import alias_columns
from tickerloom.llm.arrays import iter_rows
from tickerloom.llm.columns import row_key, text_or_empty, with_lookup
from tickerloom.operators.joins import with_join_hint
from tickerloom.operators.ranking import with_position
from tickerloom.operators.rows import union_all
from tickerloom.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

# Kana and Han are written without spaces, so each character is treated as a word.
CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
TOKEN_PATTERN = re.compile(f"[^\\W{CJK_RANGES}]+|[{CJK_RANGES}]")

LEAK_COLUMNS = ("doc", "version", "item_id", "edits")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    min_words: int = 5,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Add `leaks`: the `item_id` and minimum word edit distance (`edits`) of each `benchmark` item found in the text.

    An item matches if its edit distance (insertions, deletions and substitutions) to some passage of the text is at most
    `error_percent` of its word count, rounded down. Items with fewer than `min_words` words, including null and empty
    ones, are ignored to avoid false positives. Items with the same id, including null, are reported together.

    The benchmark is broadcast in blocks of `block_bytes`, plus at most one item, and the corpus is scanned once per
    block. Null and empty texts have no matches. Each row is searched independently, regardless of its id.
    """
    if not 0 <= error_percent < 100 or min_words < 1:
        raise ValueError(
            "error_percent must lie from 0 to 99, and min_words must be positive"
        )
    distinct_items = (
        benchmark.select(F.col("item_id").cast("bigint"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    items_with_offsets = with_position(
        distinct_items, [], ["item_id", "text"], "8 + octet_length(text)"
    )
    items = materialize(
        items_with_offsets.withColumn(
            "block", F.floor(F.col("rows_before") / block_bytes)
        )
    )
    texts = docs.select(
        *alias_columns(row_key()), F.make_valid_utf8(text_or_empty()).alias("text")
    )

    def search_block(block: int) -> DataFrame:
        rows = [
            tuple(row)
            for row in items.where(F.col("block") == block)
            .select("item_id", "text")
            .collect()
        ]
        broadcast_items = docs.sparkSession.sparkContext.broadcast(rows)
        schema = ", ".join(f"{name} bigint" for name in LEAK_COLUMNS)
        return texts.mapInArrow(
            lambda batches: _iter_leak_batches(
                batches,
                _BenchmarkIndex(broadcast_items.value, error_percent, min_words),
            ),
            schema,
        )

    blocks = [row.block for row in items.select("block").distinct().collect()] or [0]
    matches = materialize(union_all(map(search_block, blocks)))
    leaks = (
        matches.groupBy("doc", "version", "item_id")
        .agg(F.min("edits").alias("edits"))
        .groupBy("doc", "version")
        .agg(F.sort_array(F.collect_list(F.struct("item_id", "edits"))).alias("leaks"))
    )
    # Leaks are usually rare. Broadcast them if the count is small enough, to avoid shuffling the documents.
    hinted_leaks = with_join_hint(leaks, matches.count())
    return with_lookup(
        docs,
        hinted_leaks,
        row_key(),
        lambda match: {"leaks": F.coalesce(match.leaks, F.array())},
    )


def fewest_edits(pattern: Sequence[str], text: Iterable[str]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any passage of the text.

    Bit i of `v_pos` and `v_neg` encodes the vertical delta (+1 or -1) from row i to the next in the current column of
    the dynamic programming matrix. A few integer operations advance both bit vectors to the next column.
    """
    match_masks: dict[str, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


def _tokenise(text: str) -> list[str]:
    return TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: list[str]
    budget: int


class _BenchmarkIndex:
    """Aho-Corasick index over the item segments in one benchmark block."""

    def __init__(self, rows: list[tuple], error_percent: int, min_words: int) -> None:
        tokenised_items = ((item_id, _tokenise(text)) for item_id, text in rows)
        self._items = [
            _BenchmarkItem(item_id, words, len(words) * error_percent // 100)
            for item_id, words in tokenised_items
            if len(words) >= min_words
        ]
        postings_by_segment = defaultdict(list)
        for item_index, (_, words, max_edits) in enumerate(self._items):
            for start, end in pairwise(
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                postings_by_segment[" ".join(words[start:end])].append(
                    (item_index, end)
                )
        self._pieces = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            self._pieces.add_word(f" {segment} ", postings)
        self._pieces.make_automaton()

    def held_by(self, text: str) -> Iterator[tuple[int | None, int]]:
        """Yield the id and minimum edit distance of each item found in the text."""
        words = _tokenise(text)
        for item_index, candidate_starts in self._alignments(words).items():
            item = self._items[item_index]
            edits = min(
                fewest_edits(item.words, words[start:end])
                for start, end in _merge_candidate_ranges(candidate_starts, item)
            )
            if edits <= item.budget:
                yield item.item_id, edits

    def _alignments(self, words: list[str]) -> dict[int, set[int]]:
        """Return candidate start offsets for each item with a matching segment, assuming no insertions or deletions."""
        candidate_starts = defaultdict(set)
        if self._items:
            padded_text = f" {' '.join(words)} "
            char_offset = word_offset = 0
            for match_end, postings in self._pieces.iter(padded_text):
                word_offset += padded_text.count(" ", char_offset, match_end)
                char_offset = match_end
                for item_index, end in postings:
                    candidate_starts[item_index].add(word_offset - end)
        return candidate_starts


def _merge_candidate_ranges(
    candidate_starts: set[int], item: _BenchmarkItem
) -> list[list[int]]:
    """Return the word ranges that could contain a match, merging overlaps so that no word is verified twice per item."""
    ranges: list[list[int]] = []
    for offset in sorted(candidate_starts):
        start = max(offset - item.budget, 0)
        end = offset + len(item.words) + item.budget
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    return ranges


def _iter_leak_batches(
    batches: Iterable[pa.RecordBatch], index: _BenchmarkIndex
) -> Iterator[pa.RecordBatch]:
    leaks = (
        (doc, version, *leak)
        for doc, version, text in iter_rows(batches)
        for leak in index.held_by(text)
    )
    for chunk in batched(leaks, 10_000):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)], names=LEAK_COLUMNS
        )
