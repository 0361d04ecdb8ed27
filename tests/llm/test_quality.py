import math
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    collect_sorted_records,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import make_df
from tickerloom.llm.quality import (
    UNITS_PER_NAT,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tickerloom.llm.reports import quality_scores
from tickerloom.llm.tables import read_corpus_table

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_MODEL = QualityModel((0,))


def brute_force(text):
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def collect_metrics(df):
    return [
        tuple(row[name] for name in METRIC_COLUMNS)
        for row in collect_sorted_records(df)
    ]


def labels(spark, rows):
    return make_df(spark, rows, "doc_id bigint, quality int")


def test_metrics_match_hand_computed_example(spark):
    text = "a b c 𝄞#\n \n \nx a b c\nx a b c\n<y>"
    assert collect_metrics(
        score_quality(documents(spark, [(1, text)]), NEUTRAL_MODEL)
    ) == [(13, 16, 3, 1, 11, True)]


def test_metrics_match_brute_force_on_edge_case_texts(spark):
    distinct = [f"w{i}" for i in range(50)]
    texts = [
        None,
        "",
        " \n",
        "one",
        "one two",
        "a a a",
        "a a a a",
        "a\N{NO-BREAK SPACE}b\vc",
        generate_text(1, 150_000),
    ]
    texts += [
        " ".join(distinct),
        " ".join(distinct[1:]),
        " ".join(distinct[:25] + ["z"] * 25),
        "la " * 100_000,
    ]
    texts += [" ".join(distinct[:24] + ["z"] * 26)]
    assert collect_metrics(
        score_quality(documents(spark, enumerate(texts)), NEUTRAL_MODEL)
    ) == list(map(brute_force, texts))


def test_score_is_length_normalized_and_threshold_is_inclusive(spark):
    docs = documents(
        spark, [(1, generate_text(1, 60)), (2, generate_text(2, 600)), (3, None)]
    )
    result = collect_sorted_records(
        score_quality(docs, QualityModel((UNITS_PER_NAT // 2,), threshold=0.5))
    )
    assert [(row["score"], row["kept"]) for row in result] == [
        (0.5, True),
        (0.5, True),
        (0.0, False),
    ]


def test_model_rejects_low_quality_text_that_passes_rules(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 200).replace(" ", " | ")
                if n % 4 == 0
                else generate_text(n, 200)
            ),
        )
        for n in range(300)
    ]
    docs = documents(spark, rows)
    model = fit_quality_model(
        docs, labels(spark, [(n, int(n % 4 > 0)) for n in range(200)])
    )
    assert [
        row["kept"] for row in collect_sorted_records(score_quality(docs, model))
    ] == [n % 4 > 0 for n in range(300)]


def test_accuracy_on_holdout_set(spark, large_dir):
    docs, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    docs = docs.repartition(8)
    model = fit_quality_model(docs, labels_df.where("doc_id % 2 = 0"))
    holdout_df = score_quality(
        docs.join(F.broadcast(labels_df.where("doc_id % 2 = 1")), "doc_id"), model
    )
    pass_rates = dict(
        holdout_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_falls_back_to_rules_on_edge_case_rows_and_labels(spark):
    text = generate_text(1, 80)
    docs = with_conflicting_columns(
        documents(spark, [(1, text), (1, text), (2, None), (None, text)])
    )
    labels_df = labels(spark, [(None, 1), (1, 1), (1, 0), (2, None), (9, 1)])
    model = fit_quality_model(docs, with_conflicting_columns(labels_df))
    assert model.threshold == -math.inf and not any(model.log_ratios)
    result = collect_sorted_records(score_quality(docs, model))
    assert [row["kept"] for row in result] == [True, True, False, True]
    assert_conflicting_columns_preserved(result, replaced=["kept", "score", "n_words"])


def test_empty_inputs(spark):
    docs = documents(spark, [])
    assert score_quality(docs, fit_quality_model(docs, labels(spark, []))).count() == 0


def test_report_matches_brute_force(spark, small_dir):
    assert collect_metrics(quality_scores(spark, small_dir)) == [
        brute_force(text) for _, text in read_document_texts(small_dir)
    ]
