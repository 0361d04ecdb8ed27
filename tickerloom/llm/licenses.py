"""Detect license names and notices with n-gram diagonal voting, using only built-in Spark functions.

Every word n-gram in every document is hashed and joined to an index of template n-grams. Each hit votes for its
*diagonal*, the document position minus the template offset. All hits of a verbatim copy share one diagonal, and each
inserted or deleted word shifts the remaining hits to an adjacent one. Nearby diagonals are therefore merged into one
candidate, which is verified by counting the template words it matches in order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.structs import alias_columns, make_struct
from tickerloom.llm.columns import (
    ascii_lower,
    row_key,
    text_or_empty,
    with_lookup,
    extract_words,
)
from tickerloom.llm.license_texts import TEMPLATES, Template

# Every non-alphanumeric ASCII character is a word delimiter.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
LICENSE_WORD = f"[^{SEPARATORS}]+"
# Diagonals are merged if they are at most (template length // WORDS_PER_DRIFT) apart.
WORDS_PER_DRIFT = 6

ROW_KEY = ["doc", "version"]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, gram_words: int = 3
) -> DataFrame:
    """Find all license template matches in each document, ignoring ASCII punctuation and case.

    Adds `n_words` and `licenses`, an array of matches sorted by position. Each match has `start` and `end` (zero-based
    word offsets, end exclusive), its `template` index, its `label`, and its `coverage` of the template from 0 to 1.
    Null and empty texts have no words and no matches. Rows are scanned independently, regardless of their id.
    """
    template_words = [
        re.findall(LICENSE_WORD, template.text.encode().lower().decode())
        for template in templates
    ]
    if not template_words or not all(template_words):
        raise ValueError("There must be a template, and each must have a word")
    ngram_sizes = sorted({min(gram_words, len(words)) for words in template_words})
    metadata = F.array(
        *map(
            _template_metadata, templates, template_words, [gram_words] * len(templates)
        )
    )[F.col("template")]

    ngram_index = F.broadcast(
        _build_template_ngram_index(docs.sparkSession, template_words, gram_words)
    )
    hits = (
        _hash_document_ngrams(docs, ngram_sizes)
        .join(ngram_index, "hash")
        .where(F.slice("ahead", 1, F.size("gram")) == F.col("gram"))
        .select(*ROW_KEY, "template", "position", "offset")
    )
    matches = _resolve_overlapping_matches(
        _verify_candidates(_merge_diagonals(hits, metadata), metadata), metadata
    )
    matches_by_row = matches.groupBy(*ROW_KEY).agg(
        F.sort_array(
            F.collect_list(F.struct("start", "end", "template", "label", "coverage"))
        ).alias("matches")
    )
    with_word_count = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(LICENSE_WORD)).cast("bigint")
    )
    return with_lookup(
        with_word_count,
        matches_by_row,
        row_key(),
        lambda lookup: {"licenses": F.coalesce(lookup.matches, F.array())},
    )


def _template_metadata(template: Template, words: list[str], gram_words: int) -> Column:
    return make_struct(
        label=F.lit(template.label),
        family=F.lit(template.family).cast("string"),
        min_coverage=F.lit(float(template.min_coverage)),
        length=F.lit(len(words)),
        width=F.lit(min(gram_words, len(words))),
        drift=F.lit(len(words) // WORDS_PER_DRIFT if template.min_coverage < 1 else 0),
    )


def _build_template_ngram_index(
    spark: SparkSession, template_words: list[list[str]], gram_words: int
) -> DataFrame:
    """Return one row per template n-gram, with columns `template`, `offset`, `gram` and `hash`."""
    words = F.split("wording", " ")
    ngram_size = F.least(F.size(words), F.lit(gram_words))
    return (
        spark.range(1, numPartitions=1)
        .select(
            F.posexplode(F.lit([" ".join(tokens) for tokens in template_words])).alias(
                "template", "wording"
            )
        )
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.size(words) - ngram_size))
        )
        .select(
            "template",
            "offset",
            F.slice(words, F.col("offset") + 1, ngram_size).alias("gram"),
        )
        .withColumn("hash", F.xxhash64(F.size("gram"), "gram"))
    )


def _hash_document_ngrams(docs: DataFrame, ngram_sizes: list[int]) -> DataFrame:
    """Return one `hash` per row, word `position` and n-gram size, with the words starting there in `ahead`.

    Spark gives an array the same hash as its elements passed separately, so arrays are only built for hits.
    """
    words = F.col("words")
    shifted = [
        F.slice(words, i + 1, F.size(words)).alias(f"word{i}")
        for i in range(ngram_sizes[-1])
    ]
    lookahead = [F.col("window")[f"word{i}"] for i in range(ngram_sizes[-1])]
    hashes = F.array(*(F.xxhash64(F.lit(n), *lookahead[:n]) for n in ngram_sizes))
    return (
        docs.select(
            *alias_columns(row_key()),
            extract_words(ascii_lower(text_or_empty()), LICENSE_WORD).alias("words"),
        )
        .select(
            *ROW_KEY, F.posexplode(F.arrays_zip(*shifted)).alias("position", "window")
        )
        .withColumn("hash", F.explode(hashes))
        .withColumn("ahead", F.array(*lookahead))
    )


def _merge_diagonals(hits: DataFrame, metadata: Column) -> DataFrame:
    """Merge nearby diagonals into bands and return one row per band, with `votes` sorted by document position."""
    diagonal_window = Window.partitionBy(*ROW_KEY, "template").orderBy("diagonal")
    return (
        hits.repartition(*ROW_KEY)
        .groupBy(
            *ROW_KEY,
            "template",
            (F.col("position") - F.col("offset")).alias("diagonal"),
        )
        .agg(F.collect_set(F.struct("position", "offset")).alias("votes"))
        .withColumn(
            "after_gap",
            F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
            > metadata.drift,
        )
        .withColumn("band", F.count_if("after_gap").over(diagonal_window))
        .groupBy(*ROW_KEY, "template", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _verify_candidates(candidates: DataFrame, metadata: Column) -> DataFrame:
    """Chain the votes that advance in both document and template, and keep candidates that reach `min_coverage`."""

    def extend_chain(acc: Column, vote: Column) -> Column:
        gain = F.least(
            vote.position - acc.position, vote.offset - acc.offset, metadata.width
        )
        extended = make_struct(
            position=vote.position, offset=vote.offset, matched=acc.matched + gain
        )
        return F.when(gain > 0, extended).otherwise(acc)

    first = F.col("votes")[0]
    chain = F.aggregate(
        "votes",
        make_struct(
            position=first.position, offset=first.offset, matched=metadata.width
        ),
        extend_chain,
    )
    return (
        candidates.withColumn("chain", chain)
        .select(
            *ROW_KEY,
            "template",
            metadata.label.alias("label"),
            first.position.cast("bigint").alias("start"),
            (F.col("chain.position") + metadata.width).cast("bigint").alias("end"),
            (F.col("chain.matched") / metadata.length).alias("coverage"),
        )
        .where(F.col("coverage") >= metadata.min_coverage)
    )


def _resolve_overlapping_matches(matches: DataFrame, metadata: Column) -> DataFrame:
    """Deduplicate overlapping matches within a family, preferring the highest coverage, then the longest template."""
    position_window = Window.partitionBy(*ROW_KEY, "family").orderBy(
        "start", "template"
    )
    previous_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_order = [F.desc("coverage"), metadata.length.desc(), "template", "start"]
    rank_window = Window.partitionBy(*ROW_KEY, "family", "passage").orderBy(*rank_order)
    return (
        matches.withColumn("family", metadata.family)
        .withColumn("after_gap", F.col("start") >= previous_max_end)
        .withColumn("passage", F.count_if("after_gap").over(position_window))
        .withColumn("place", F.row_number().over(rank_window))
        .where("family IS NULL OR place = 1")
    )
