import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    collect_sorted_records,
    stored,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import make_df
from tickerloom.llm.decontamination import TOKEN_PATTERN, fewest_edits, find_leaks
from tickerloom.llm.reports import benchmark_contamination


def brute_force_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def benchmark(spark, rows):
    return make_df(spark, list(rows), "item_id bigint, text string")


def leaks(df):
    return [
        [tuple(leak.values()) for leak in row["leaks"]]
        for row in collect_sorted_records(df)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert fewest_edits(pattern, text) == brute_force_edit_distance(pattern, text)


def test_max_edit_distance_is_20_percent_of_item_words(spark):
    item = generate_text(1, 20)
    texts = [
        f"{generate_text(2, 100_000)} {item.upper().replace(' ', ',\n')}!",
        replace_random_words(item, 4, 1),
        replace_random_words(item, 5, 1),
        item.split(" ", 4)[4],
        generate_text(3, 50),
        "前文天地玄黄宇宙洪荒后文",
    ]
    result = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark(spark, [(7, item), (8, "天地玄黄，宇宙洪荒")]),
    )
    assert leaks(result) == [[(7, 0)], [(7, 4)], [], [(7, 4)], [], [(8, 0)]]


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_leaks_match_brute_force(spark, block_bytes):
    rng = random.Random(1)
    items = [rng.choices(["a", "b", "ab"], k=rng.randrange(5, 22)) for _ in range(10)]
    texts = [rng.choices(["a", "b", "ab"], k=rng.randrange(80)) for _ in range(60)]
    distances = [
        [(n, brute_force_edit_distance(item, text)) for n, item in enumerate(items)]
        for text in texts
    ]
    expected = [
        [(n, edits) for n, edits in row if edits <= len(items[n]) * 30 // 100]
        for row in distances
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    assert (
        leaks(find_leaks(docs, benchmark_df, error_percent=30, block_bytes=block_bytes))
        == expected
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    item = generate_text(1, 10)
    benchmark_df = benchmark(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "too short")],
    )
    docs = documents(
        spark, [(1, item), (1, item), (2, None), (2, "too short"), (None, item)]
    )
    result = find_leaks(
        with_conflicting_columns(docs), with_conflicting_columns(benchmark_df)
    )
    expected_leaks = [(None, 0), (1, 0)]
    assert leaks(result) == [expected_leaks, expected_leaks, [], [], expected_leaks]
    assert_conflicting_columns_preserved(
        collect_sorted_records(result), replaced=["leaks"]
    )


def test_empty_inputs(spark):
    assert leaks(
        find_leaks(documents(spark, [(1, generate_text(1, 9))]), benchmark(spark, []))
    ) == [[]]
    assert (
        find_leaks(
            documents(spark, []), benchmark(spark, [(1, generate_text(1, 9))])
        ).count()
        == 0
    )


def test_report_flags_only_documents_containing_benchmark_items(spark, small_dir):
    def normalize_text(text):
        return " ".join(TOKEN_PATTERN.findall(text.casefold()))

    items = [
        (item["item_id"], normalize_text(item["text"]))
        for item in stored(small_dir, "benchmark")
    ]
    for row, (_, text) in zip(
        collect_sorted_records(benchmark_contamination(spark, small_dir)),
        read_document_texts(small_dir),
        strict=True,
    ):
        normalized = normalize_text(text)
        reported_ids = [
            int(item_id) for item_id in row["item_ids"].split(",") if item_id
        ]
        assert row["contaminated"] == bool(reported_ids)
        for item_id, item in items:
            if item_id in reported_ids:
                assert (
                    brute_force_edit_distance(item.split(), normalized.split())
                    <= len(item.split()) // 5
                )
            else:
                assert item not in normalized
