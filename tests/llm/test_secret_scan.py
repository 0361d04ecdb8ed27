import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    collect_sorted_records,
    read_document_texts,
    with_conflicting_columns,
)
from tickerloom.llm.reports import secret_spans
from tickerloom.llm.secret_scan import scan_secrets, window_entropies

# All keys, tokens and passwords in this file are fake test values.
BASE64 = string.ascii_letters + string.digits + "+/"
TOKEN = "q7Zp2Lx9Vb4Nc8Rt1Ym6Kd3Wf5Hg0Js"


def brute_force_secret_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts, **scan_kwargs):
    result = collect_sorted_records(
        scan_secrets(documents(spark, enumerate(texts)), **scan_kwargs)
    )
    return [[tuple(span.values()) for span in row["secrets"]] for row in result]


@settings(deadline=None, database=None)
@given(st.text("abcd1", max_size=60), st.integers(1, 12))
def test_incremental_entropy_matches_shannon_formula(text, window):
    window_counts = [
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    ]
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_detects_known_secret_patterns(spark):
    texts = [
        '𝄞 API_Key\' : "abc.def"',
        "token=" + "ab" * 12,
        "secret: token: abcdefg",
        "AKIA" + "A" * 15 + " AKIA" + "A" * 16,
        "to\N{KELVIN SIGN}en=abcdefg " + "a" * 23,
        None,
        "",
    ]
    expected = [
        [("assign", 2, 21)],
        [("assign", 0, 30), ("hex", 6, 30)],
        [],
        [("access", 20, 40)],
        [],
        [],
        [],
    ]
    assert collect_secret_spans(spark, texts) == expected


def test_flags_high_entropy_strings_unless_allowlisted(spark):
    allowlisted = [
        f"sha256-{TOKEN}",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "0123456789ABCDEFGHIJKLMNOP",
    ]
    texts = [f"see {TOKEN}.", f"password={TOKEN}", "password=example123", *allowlisted]
    assert collect_secret_spans(spark, texts) == [
        [("entropy_base64", 4, 35)],
        [("assign", 0, 40)],
        [("assign", 0, 19)],
        [],
        [],
        [],
    ]
    assert all(collect_secret_spans(spark, allowlisted, allow_list=[]))


def test_recall_on_random_tokens_per_alphabet(spark):
    rng = random.Random(1)
    for alphabet in ("0123456789ABCDEF", string.ascii_uppercase + "234567", BASE64):
        spans_per_doc = collect_secret_spans(
            spark, ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
        )
        assert sum(map(bool, spans_per_doc)) >= 0.97 * len(spans_per_doc)


def test_locates_token_inside_long_candidate(spark):
    ((kind, start, end),) = collect_secret_spans(
        spark, [f"{'x' * 200_000}{TOKEN}{'x' * 200_000} {generate_text(1, 50_000)}"]
    )[0]
    assert (
        kind == "entropy_base64"
        and 199_990 < start <= 200_000
        and 200_031 <= end < 200_041
    )


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs = spark.sql(f"SELECT 1 AS doc_id, string(X'C3') || ' {TOKEN}' AS text")
    assert scan_secrets(docs).select("secrets").first().secrets[0].start == 2


def test_edge_case_ids_conflicting_columns_and_empty_input(spark):
    result = collect_sorted_records(
        scan_secrets(
            with_conflicting_columns(
                documents(spark, [(1, TOKEN), (1, TOKEN), (None, TOKEN)])
            )
        )
    )
    assert [len(row["secrets"]) for row in result] == [1, 1, 1]
    assert_conflicting_columns_preserved(result)
    assert scan_secrets(documents(spark, [])).count() == 0


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    text = f"é Token = '{'ab' * 12}' password=short api_key:AKIA{'A' * 16}"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = "assign:2:35,hex:11:35,assign:52:80,access:60:80"
    (row,) = collect_sorted_records(secret_spans(spark, str(tmp_path)))
    assert tuple(row.values()) == (
        1,
        2,
        1,
        1,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_report_matches_brute_force(spark, small_dir):
    for row, (doc_id, text) in zip(
        collect_sorted_records(secret_spans(spark, small_dir)),
        read_document_texts(small_dir),
        strict=True,
    ):
        spans = brute_force_secret_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(span[0] for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert tuple(row.values()) == (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
            serialized_spans,
        )
