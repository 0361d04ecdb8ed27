import re

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    collect_sorted_records,
    read_document_texts,
    with_conflicting_columns,
)
from tickerloom.llm.license_texts import NOTICES, Template
from tickerloom.llm.licenses import scan_licenses
from tickerloom.llm.reports import license_mentions

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def matches(spark, texts, *templates):
    docs = documents(spark, enumerate(texts))
    result = scan_licenses(docs, templates) if templates else scan_licenses(docs)
    return [
        [(m["label"], m["start"], m["end"], m["coverage"]) for m in row["licenses"]]
        for row in collect_sorted_records(result)
    ]


def test_phrases_require_exact_token_match(spark, many_tasks):
    texts = [
        "MIT-License; mit\nlicense",
        "the GNU General_Public@License",
        "general public good license, submit license, mit licenses, émit license, apache",
        None,
        "",
    ]
    assert matches(spark, texts) == [
        [("mit", 0, 2, 1.0), ("mit", 2, 4, 1.0)],
        [("gpl", 2, 5, 1.0)],
        [],
        [],
        [],
    ]


def test_merges_nearby_diagonals_but_not_distant_or_reordered_fragments(spark):
    words = [f"w{i}" for i in range(24)]
    variants = [
        ["x", *words, *words],
        [*words[:8], "x", "y", *words[8:16], *words[17:]],
        [*words[:12], *["x"] * 30, *words[12:]],
        [*words[12:], *words[:12]],
    ]
    actual = matches(
        spark,
        map(" ".join, variants),
        Template("own", " ".join(words), min_coverage=0.6),
    )
    assert actual == [
        [("own", 1, 25, 1.0), ("own", 25, 49, 1.0)],
        [("own", 0, 25, 23 / 24)],
        [],
        [],
    ]


def test_detects_each_notice_and_keeps_only_best_match(spark):
    texts = [
        f"{generate_text(1, 9)}\n * {notice.text.upper()}\n{generate_text(2, 9)}"
        for notice in NOTICES
    ]
    actual = [
        [(label, start, coverage) for label, start, _, coverage in row]
        for row in matches(spark, texts, *NOTICES)
    ]
    assert actual == [[(notice.label, 9, 1.0)] for notice in NOTICES]


def test_long_text_with_many_matches(spark):
    (actual,) = matches(
        spark, [f"{generate_text(1, 100_000)} {'apache license ' * 20_000}"]
    )
    assert [start for _, start, _, _ in actual] == list(range(100_000, 140_000, 2))


def test_null_and_duplicate_ids_with_conflicting_columns(spark):
    rows = [
        (1, "mit license"),
        (1, "mit license"),
        (1, "no license"),
        (None, "cc by-sa 4.0"),
    ]
    result = collect_sorted_records(
        scan_licenses(with_conflicting_columns(documents(spark, rows)))
    )
    assert [[match["label"] for match in row["licenses"]] for row in result] == [
        ["mit"],
        ["mit"],
        [],
        ["cc-by-sa"],
    ]
    assert_conflicting_columns_preserved(result, replaced=["n_words"])


def test_accepts_empty_input_and_rejects_empty_template(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Template("none", "...")])


def test_report_matches_brute_force(spark, small_dir):
    for row, (doc_id, text) in zip(
        collect_sorted_records(license_mentions(spark, small_dir)),
        read_document_texts(small_dir),
        strict=True,
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        mentions = [
            (start, label)
            for start in range(len(words))
            for label, phrase in PHRASES.items()
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in mentions]
        labels = sorted({label for _, label in mentions})
        expected = (
            doc_id,
            len(words),
            len(mentions),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert tuple(row.values())[:6] == expected
        assert set(labels) <= set(row["labels"].split(",")) and row["score"] == bool(
            row["labels"]
        )
