import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    collect_sorted_records,
    read_document_texts,
    with_conflicting_columns,
)
from tickerloom.llm.reports import repeated_passages
from tickerloom.llm.suffix_dedup import BLOCK_BYTES, remove_duplicate_substrings
from tickerloom.llm.suffix_sort import HASH_BASE, PrefixHashes, sort_suffixes


def brute_force_dedup(rows, min_bytes):
    """Return the removed spans and remaining bytes for each row. Rows must be sorted by ID."""
    seen, results = set(), []
    for _, text in rows:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                kept_bytes,
            )
        )
    return results


def collect_dedup_results(df):
    return [
        ([(span["start"], span["end"]) for span in row["removed"]], row["kept"])
        for row in collect_sorted_records(df)
    ]


# With base 1 the hash is just the byte sum, so collisions are frequent and a correct sort depends on verification.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
@settings(deadline=None, database=None)
@given(st.text("ab\0", max_size=80), st.integers(1, 30), st.integers(1, 3))
def test_suffixes_are_sorted_in_byte_order(base, text, depth, bucket_count):
    data, starts = text.encode(), np.arange(len(text))
    depths = np.minimum(depth, len(data) - starts)
    buckets = starts % bucket_count
    order, lcp_lengths = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, depths, buckets, base
    )
    suffixes = [(buckets[start], data[start : start + depth]) for start in starts]
    assert order.tolist() == sorted(range(len(data)), key=suffixes.__getitem__)
    for previous, current, lcp_length in zip(order, order[1:], lcp_lengths[1:]):
        assert (suffixes[previous] == suffixes[current]) == (
            lcp_length == depths[current]
        )


def test_substring_hash_is_position_independent():
    hashes = PrefixHashes(np.frombuffer(b"abcxxabcyabd", np.uint8))
    assert hashes.sliding(3)[0] == hashes.sliding(3)[5] != hashes.sliding(3)[9]
    assert hashes.common_extensions(
        np.array([0, 0]), np.array([5, 9]), np.array([7, 3])
    ).tolist() == [3, 2]


def test_removes_duplicate_substrings(spark):
    rows = [(1, "abcdef"), (2, "xxabcdxcdefx"), (3, "zzzzzz"), (4, "abc"), (5, "defxx")]
    assert collect_dedup_results(
        remove_duplicate_substrings(documents(spark, rows), min_bytes=4)
    ) == [
        ([], b"abcdef"),
        ([(2, 6), (7, 11)], b"xxxx"),
        ([(1, 6)], b"z"),
        ([], b"abc"),
        ([(0, 4)], b"x"),
    ]


@pytest.mark.parametrize(("length", "crowd"), [(100, 1024), (100, 1), (12, 3), (3, 2)])
def test_dedup_matches_brute_force(spark, many_tasks, length, crowd):
    rng = random.Random(length)
    passage = generate_text(0, 40)
    texts = [
        None,
        "",
        "é" * 300,
        "ab" * 200,
        passage,
        passage,
        passage[:99],
        passage[:100],
        "𝄞" * 26,
    ]
    texts += [
        f"{generate_text(seed, 5)} {passage[rng.randrange(90) :]} {generate_text(-seed, 5)}"
        for seed in range(1, 12)
    ]
    texts += [replace_random_words(passage, 1, seed) for seed in range(6)]
    texts += ["".join(rng.choices("ab", k=200)) for _ in range(4)]
    rows = list(enumerate(rng.sample(texts, len(texts)), start=-3))
    assert collect_dedup_results(
        remove_duplicate_substrings(documents(spark, rows), length, crowd)
    ) == brute_force_dedup(rows, length)


def test_deduplicates_texts_spanning_multiple_blocks(spark):
    long_text = generate_text(1, BLOCK_BYTES // 3)
    rows = [
        (1, f"{long_text} {long_text[5000:90000]}"),
        (2, replace_random_words(long_text, 40, 2)),
        (3, "a" * (2 * BLOCK_BYTES + 7)),
    ]
    assert collect_dedup_results(
        remove_duplicate_substrings(documents(spark, rows))
    ) == brute_force_dedup(rows, 100)


def test_handles_duplicate_ids_nulls_and_conflicting_columns(spark):
    first = generate_text(1, 30)
    second = generate_text(2, 30)
    rows = [
        (1, first),
        (1, first),
        (2, first),
        (2, second),
        (None, second),
        (None, None),
    ]
    result = collect_sorted_records(
        remove_duplicate_substrings(with_conflicting_columns(documents(spark, rows)))
    )
    expected = [first, first, "", second, "", ""]
    assert sorted(
        (str(row["doc_id"]), str(row["text"]), row["kept"].decode()) for row in result
    ) == sorted(
        (str(doc_id), str(text), kept_text)
        for (doc_id, text), kept_text in zip(rows, expected)
    )
    assert_conflicting_columns_preserved(result, replaced=["kept"])


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_repeated_passages_report_matches_brute_force(spark, small_dir):
    rows = read_document_texts(small_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, brute_force_dedup(rows, 100)
        )
    ]
    assert [
        tuple(row.values())
        for row in collect_sorted_records(repeated_passages(spark, small_dir))
    ] == expected
