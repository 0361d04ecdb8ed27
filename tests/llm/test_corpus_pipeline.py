from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    collect_sorted_records,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, make_df
from tickerloom.llm.tables import SCHEMAS

BENCHMARK_ITEM = generate_text(-1000, 30)
CLEAN_TEXTS = [generate_text(seed, 120) for seed in range(12)]
BAD_TEXTS = [
    CLEAN_TEXTS[0],
    replace_random_words(CLEAN_TEXTS[1], 1, 0),
    f"{generate_text(50, 90)} {replace_random_words(BENCHMARK_ITEM, 2, 0)}",
    "too short",
    "again " * 99,
    None,
]


def document(doc_id, text):
    return (doc_id, text, "en", "web", len(text or ""))


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [document(*row) for row in enumerate(CLEAN_TEXTS + BAD_TEXTS)],
        "labels": [(doc_id, 1, 0) for doc_id in range(6)],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_pipeline_drops_bad_documents_and_shards_clean_ones(spark, corpus_dir):
    result = collect_sorted_records(corpus_pipeline.run(spark, corpus_dir))
    assert [(row["doc_id"], row["text"], row["shard_id"]) for row in result] == [
        (*row, 1) for row in enumerate(CLEAN_TEXTS)
    ]


def test_cli_writes_shards_and_refuses_to_overwrite(spark, corpus_dir, tmp_path):
    argv = [corpus_dir, str(tmp_path / "shards")]
    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    (shard_file,) = (tmp_path / "shards" / "shard_id=1").glob("*.parquet")
    assert sorted(pq.ParquetFile(shard_file).read()["text"].to_pylist()) == sorted(
        CLEAN_TEXTS
    )


def test_mixing_upsamples_small_source_and_downsamples_large_source(spark, corpus_dir):
    rows = [
        (doc_id, "two words", "en", "a" if doc_id < 25 else "b", 9)
        for doc_id in range(30)
    ]
    mixed = collect_sorted_records(
        corpus_pipeline.mix_to_weights(
            spark, make_df(spark, rows, SCHEMAS["documents"]), corpus_dir
        )
    )
    assert Counter(row["source"] for row in mixed) == {"a": 15, "b": 15}


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [1, 1, None]),
        ("near_duplicates", [1, 2, 3, None]),
        ("decontamination", [1, 1, 2, 3, None]),
        ("source_mixing", [1, 1, 2, 3, None]),
        ("sharding", [1, 1, 2, 3, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [
        (1, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[0]),
        (2, None),
        (3, ""),
        (None, CLEAN_TEXTS[1]),
    ]
    docs = with_conflicting_columns(
        make_df(
            spark, [(*row, None, None, None) for row in texts], SCHEMAS["documents"]
        )
    )
    result = stage(spark, docs, corpus_dir)
    assert [row["doc_id"] for row in collect_sorted_records(result)] == kept
    assert result.columns == corpus_pipeline.DOCUMENT_COLUMNS or name == "sharding"
    assert stage(spark, docs.limit(0), corpus_dir).count() == 0
