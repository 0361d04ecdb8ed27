from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    collect_sorted_records,
    with_conflicting_columns,
)
from tests.support import make_df
from tickerloom.llm.mixing import mix_sources, explode_epochs, assign_cyclic_weights
from tickerloom.llm.reports import source_mix


def make_documents_df(spark, rows):
    return make_df(
        spark, list(rows), "doc_id bigint, text string, source string"
    ).repartition(3)


def make_weights_df(spark, rows):
    return make_df(spark, rows, "source string, weight double")


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources = [None, "𝄞", "\N{REPLACEMENT CHARACTER}", "a", "a", "B", ""]
    actual = dict(
        assign_cyclic_weights(
            make_documents_df(spark, [(1, "x", source) for source in sources])
        ).collect()
    )
    assert actual == {
        "": 1,
        "B": 2,
        "a": 3,
        "\N{REPLACEMENT CHARACTER}": 1,
        "𝄞": 2,
        None: 3,
    }


def test_redistributes_capped_source_budget_and_samples_after_full_epochs(
    spark, many_tasks
):
    counts = {"a": 67, "b": 11, "c": 2, None: 20}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = make_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs))
    # Of the 1000-word budget, c is capped at 60. Half of the remainder exceeds b's cap, leaving 610 for a and null.
    expected_targets = {"a": 305, "b": 330, "c": 60, None: 305}
    expected_copies = {
        "a": [1] * 31 + [0] * 36,
        "b": [3] * 11,
        "c": [3] * 2,
        None: [2] * 11 + [1] * 9,
    }
    for source, rows in group_by_source(collect_sorted_records(mixed_df)).items():
        assert {row["target"] for row in rows} == {expected_targets[source]}
        assert [
            row["copies"] for row in sorted(rows, key=lambda row: row["draw"])
        ] == expected_copies[source]
    assert explode_epochs(mixed_df).count() == sum(map(sum, expected_copies.values()))


def test_sampling_is_quality_weighted_and_deterministic(spark):
    docs = make_documents_df(
        spark, [(doc_id, "one word", "a") for doc_id in range(4000)]
    )
    mix_kwargs = dict(
        weights=make_weights_df(spark, [("a", 1)]),
        quality=1 + 3 * (F.col("doc_id") % 2),
        budget_share=0.1,
    )
    sampled_ids, rerun_ids, other_seed_ids = (
        {
            row["doc_id"]
            for row in collect_sorted_records(mix_sources(df, seed=seed, **mix_kwargs))
            if row["copies"]
        }
        for df, seed in ((docs, 0), (docs.repartition(7), 0), (docs, 1))
    )
    assert len(sampled_ids) == 400 and sampled_ids == rerun_ids != other_seed_ids
    assert sum(doc_id % 2 for doc_id in sampled_ids) / 400 == pytest.approx(
        0.79, abs=0.06
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (2, None, "s"),
        (3, "", "empty"),
        (4, "c d e", "unlisted"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*rows, (5, generate_text(1, 100_000), "zero"), (None, "f", "s")]
        )
    )
    weights_df = make_weights_df(
        spark,
        [("s", 1), ("s", 1), ("empty", 1), ("zero", 0), ("absent", 5), (None, None)],
    )
    result = collect_sorted_records(
        mix_sources(docs, weights_df, quality=F.lit(None).cast("double"))
    )
    expected = [
        (2, 15, 3),
        (2, 15, 3),
        (0, 15, 3),
        (0, 0, 0),
        (3, 0, 0),
        (100_000, 0, 0),
        (1, 15, 3),
    ]
    assert [(row["size"], row["target"], row["copies"]) for row in result] == expected
    assert_conflicting_columns_preserved(result, replaced=["size"])


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs)).count() == 0


def test_report_meets_every_source_target(spark, small_dir):
    groups = group_by_source(
        collect_sorted_records(source_mix(spark, small_dir))
    ).values()
    assert sum(rows[0]["target"] for rows in groups) == pytest.approx(
        sum(rows[0]["source_size"] for rows in groups)
    )
    for rows in groups:
        assert rows[0]["source_size"] == sum(row["size"] for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2
        )
        assert all(row["taken"] <= 3 * row["size"] for row in rows)
