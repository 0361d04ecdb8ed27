"""Classify document quality with two heuristic rules and a hashed n-gram likelihood ratio.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is fitted on trusted
documents and one on the whole corpus; a document's score is the mean log ratio of its features' probabilities under
the two (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). Only bucket counts are
shuffled, and documents are then scored row by row using only built-in Spark functions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.structs import let, make_struct
from tickerloom.llm.columns import (
    WORD_PATTERN,
    array_sum,
    text_or_empty,
    with_struct_fields,
    extract_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
START_BITS = 32

# Log ratios are stored as fixed-point integers so that sums do not depend on summation order.
UNITS_PER_NAT = 10_000
HELD_OUT_EVERY = 4
# Cost of rejecting a good document, relative to keeping a bad one.
FALSE_NEGATIVE_COST = 2


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios and the minimum score required to keep a document."""

    log_ratios: tuple[int, ...]
    threshold: float = -math.inf

    def score(self, words: Column) -> Column:
        """Return the mean feature log ratio of a word array in nats, or 0 if the array is empty."""
        lookup_table = F.from_json(
            F.lit(json.dumps(self.log_ratios, separators=(",", ":"))), "array<int>"
        )

        def log_ratio(word: Column, position: Column) -> Column:
            unigram_bucket, bigram_bucket = _hash_ngram_buckets(
                F.get(words, position - 1), word, len(self.log_ratios)
            )
            return lookup_table[unigram_bucket] + lookup_table[bigram_bucket]

        return array_sum(F.transform(words, log_ratio)) / (
            2.0 * UNITS_PER_NAT * F.greatest(F.size(words), F.lit(1))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_buckets: int = 1 << 15,
    max_labelled: int = 20_000,
) -> QualityModel:
    """Fit the raw multinomial on all of `docs`, and the trusted one on documents labelled with `quality` 1.

    At most `max_labelled` labels are used, sampled by a hash of `doc_id`. A quarter of the trusted documents are held
    out and used with the negative examples to select the threshold. Labels with a null id or quality are ignored, and
    the lowest quality is used if an id has several. Without trusted documents every score is 0, and if either class
    is missing the model rejects nothing.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("trusted"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    is_train = F.col("trusted") & (F.pmod(F.hash("doc_id"), HELD_OUT_EVERY) > 0)
    raw_counts = _bucket_counts(docs, n_buckets)
    trusted_counts = _bucket_counts(labelled.where(is_train), n_buckets)
    model = QualityModel(_log_ratios(trusted_counts, raw_counts))
    return replace(
        model,
        threshold=_select_threshold(score_quality(labelled.where(~is_train), model)),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Compute quality metrics and flags per row, so duplicate rows and null ids need no special handling.

    Words are split on ASCII whitespace; a null text has none. Adds:

    - `n_words`, `word_chars` (characters in words) and `n_symbols` (characters that suggest markup);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text;
    - `base_failed`: fewer than 50 words, or more than half of them in repeated trigrams;
    - `score` under the model, and `kept`: the rules pass and the score is at least the threshold.
    """
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return make_struct(
            n_words=F.size(words).cast("bigint"),
            word_chars=F.length(F.array_join(words, "")).cast("bigint"),
            n_symbols=F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("bigint"),
            n_dup_lines=let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ).cast("bigint"),
            n_repeat_words=_count_repeated_words(words),
            score=model.score(words),
        )

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("score") >= model.threshold),
    }
    return with_struct_fields(
        docs, let(extract_words(text), compute_metrics)
    ).withColumns(flags)


def _hash_ngram_buckets(
    previous_word: Column, word: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return the buckets of the unigram and bigram ending at `word`. The first word is paired with an empty string."""
    bigram_hash = F.hash(F.coalesce(previous_word, F.lit("")), word)
    return F.pmod(F.hash(word), n_buckets), F.pmod(bigram_hash, n_buckets)


def _bucket_counts(docs: DataFrame, n_buckets: int) -> list[int]:
    words = F.col("words")
    bigrams = F.arrays_zip(
        F.array_prepend(words, "").alias("previous"), words.alias("word")
    )
    counts = dict(
        docs.select(extract_words(text_or_empty()).alias("words"))
        .select(F.inline(bigrams))
        .where("word IS NOT NULL")
        .select(
            F.explode(
                F.array(
                    *_hash_ngram_buckets(F.col("previous"), F.col("word"), n_buckets)
                )
            ).alias("bucket")
        )
        .groupBy("bucket")
        .count()
        .collect()
    )
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def _log_ratios(trusted_counts: list[int], raw_counts: list[int]) -> tuple[int, ...]:
    """Return log ratios of trusted counts to rescaled raw counts. Add-one smoothing keeps rare buckets near zero."""
    scale = sum(trusted_counts) / max(sum(raw_counts), 1)
    return tuple(
        round(UNITS_PER_NAT * math.log((trusted + 1) / (scale * raw + 1)))
        for trusted, raw in zip(trusted_counts, raw_counts)
    )


def _select_threshold(held_out: DataFrame) -> float:
    """Return the midpoint between adjacent scores with the lowest error cost on documents that pass the rules."""
    scored = (
        held_out.where("NOT base_failed")
        .groupBy("doc_id", "trusted")
        .agg(F.min("score").alias("score"))
    )
    sorted_rows = sorted(scored.select("score", "trusted").collect())
    threshold, cost, min_cost = -math.inf, 0, 0
    for rejected, accepted in pairwise(sorted_rows):
        cost += HELD_OUT_EVERY * FALSE_NEGATIVE_COST if rejected.trusted else -1
        if cost < min_cost and rejected.score < accepted.score:
            threshold = (rejected.score + accepted.score) / 2
            min_cost = cost
    return threshold


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, which are found by sorting so that duplicates are adjacent.

    Integers sort much faster than structs, so each n-gram is first packed into a bigint with its hash in the high bits
    and its start offset in the low bits. Only the few that share a hash are sorted again by their text.
    """
    ngram_count = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))

    def pack_ngram(word: Column, start: Column) -> Column:
        ngram_hash = F.hash(word, *(words[start + i] for i in range(1, REPEAT_WINDOW)))
        return F.shiftleft(ngram_hash.cast("bigint"), START_BITS) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << START_BITS) - 1).cast("int")
        return make_struct(
            text=F.concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW))),
            start=start,
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return array_sum(
            F.transform(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW)))
        )

    candidates = _filter_duplicate_entries(
        F.transform(F.slice(words, 1, ngram_count), pack_ngram),
        lambda x: F.shiftright(x, START_BITS),
    )
    repeated = _filter_duplicate_entries(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram.text
    )
    return let(F.sort_array(repeated.start), count_covered_words)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose `key` occurs more than once. Sorting the entries must also order them by `key`."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, i - 1))) | (
                key(entry) == key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)
