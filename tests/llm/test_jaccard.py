import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    collect_sorted_records,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tickerloom.llm.jaccard import (
    drop_near_duplicates,
    assign_jaccard_groups,
    jaccard_similarity_join,
)
from tickerloom.llm.reports import similar_documents
from tickerloom.llm.shingles import (
    BAND_MASK,
    JaccardThreshold,
    intersection_upper_bounds,
)
from tickerloom.llm.shingles import intersection_size as count_shared


def brute_force_similar_pairs(rows, shingle_size, threshold):
    """Return each document's shingle set and all similar pairs as (larger ID, smaller ID, similarity)."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    return shingles, [
        (right_id, left_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if left
        and denominator * min(len(left), len(right))
        >= numerator * max(len(left), len(right))
        if denominator * len(left & right) >= numerator * len(left | right)
    ]


def brute_force_components(rows, shingle_size, threshold):
    """Return (doc_id, shingle count, component ID) for each row. Expects rows sorted by ID."""
    shingles, pairs = brute_force_similar_pairs(rows, shingle_size, threshold)
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id, _ in pairs:
        merged = components[left_id] | components[right_id]
        components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    ]


def collect_components(df):
    return [
        (row["doc_id"], row["n_shingles"], row["component_id"])
        for row in collect_sorted_records(df)
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
def test_candidate_filters_have_no_false_negatives_at_threshold(threshold):
    rng = np.random.default_rng(1)
    similarity = JaccardThreshold(threshold)
    for overlap in [*range(1, 140), 255, 256, 1000, 4095]:
        differences = similarity.most_differences(overlap)
        for num_left_only in {0, differences // 2, differences}:
            hashes = rng.integers(0, 1 << 64, overlap + differences, np.uint64)
            left = np.sort(hashes[: num_left_only + overlap])
            right = np.sort(hashes[num_left_only:])
            band = max(len(left), len(right)).bit_length()
            shared_keys = np.intersect1d(
                similarity.part_keys(left), similarity.part_keys(right)
            )
            assert np.count_nonzero(
                shared_keys & BAND_MASK == band
            ) > similarity.spare_keys(band)
            bitmaps = (
                similarity.bitmap(left, band),
                similarity.bitmap(right, band)[None],
            )
            assert (
                intersection_upper_bounds(
                    bitmaps[0], len(left), bitmaps[1], np.array([len(right)])
                )[0]
                >= overlap
            )
            assert count_shared(left, right) == overlap and similarity.is_reached(
                overlap, len(left), len(right)
            )
            assert not similarity.is_reached(overlap - 1, len(left), len(right))


def test_groups_match_hand_computed_example(spark):
    words = "a b c d e f g h i j k l m".split()
    rows = [
        (1, " ".join(words[:11])),
        (2, "\t".join(words[:12]).upper()),
        (3, " ".join(words)),
        (4, " ".join(words[:10])),
        (5, "É x"),
        (6, "é x"),
        (7, "é  X\n"),
        (8, " "),
        (9, " "),
        (10, None),
    ]
    result = assign_jaccard_groups(
        documents(spark, rows), shingle_words=3, threshold=0.9
    )
    shingle_counts = [9, 10, 11, 8, 1, 1, 1, 0, 0, 0]
    component_ids = [1, 1, 1, 4, 5, 6, 6, 8, 9, 10]
    assert collect_components(result) == list(
        zip(range(1, 11), shingle_counts, component_ids)
    )


# cell_load=1 defers nearly all pairs to the second pass, split across many blocks.
@pytest.mark.parametrize(
    ("width", "threshold", "cell_load"), [(3, 0.9, 64), (5, 0.8, 1)]
)
def test_groups_match_brute_force(spark, many_tasks, width, threshold, cell_load):
    rng = random.Random(width)
    base_text = generate_text(0, 130)
    texts = [
        replace_random_words(base_text, rng.randrange(4), seed) for seed in range(70)
    ] + [generate_text(seed, 60) for seed in range(1, 20)]
    chain = [generate_text(99, 250)]
    for seed in range(8):
        chain.append(replace_random_words(chain[-1], 3, seed) + f" more{seed}")
    texts += chain + [
        generate_text(5, 20_000),
        replace_random_words(generate_text(5, 20_000), 300, 1),
        replace_random_words(generate_text(5, 20_000), 900, 2),
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)), start=-5))
    result = assign_jaccard_groups(documents(spark, rows), width, threshold, cell_load)
    assert collect_components(result) == brute_force_components(rows, width, threshold)


def test_join_returns_all_near_duplicate_pairs_and_one_pair_per_exact_duplicate(spark):
    rows = [
        (seed, replace_random_words(generate_text(seed % 2, 130), 1 + seed % 3, seed))
        for seed in range(80)
    ]
    pairs_df = jaccard_similarity_join(
        documents(spark, [*rows, (80, rows[3][1]), (81, rows[3][1])]), cell_load=1
    )
    assert_same_rows(
        pairs_df,
        [*brute_force_similar_pairs(rows, 5, 0.8)[1], (80, 3, 1.0), (81, 3, 1.0)],
    )


def test_null_and_duplicate_ids_with_conflicting_columns(spark):
    text_a, text_b, text_c = (generate_text(seed, 90) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, replace_random_words(text_b, 1, 0)),
        (4, text_c),
        (None, text_c),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (5, None), (6, None)]))
    result = collect_sorted_records(assign_jaccard_groups(docs))
    assert [row["component_id"] for row in result] == [1, 1, 1, 1, 1, 4, 5, 6, 4]
    assert_conflicting_columns_preserved(result)
    deduplicated = collect_sorted_records(drop_near_duplicates(docs))
    assert [row["doc_id"] for row in deduplicated] == [1, 4, 5, 6]
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert assign_jaccard_groups(documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark, small_dir):
    assert collect_components(
        similar_documents(spark, small_dir)
    ) == brute_force_components(read_document_texts(small_dir), 3, 0.9)
