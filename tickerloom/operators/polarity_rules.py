"""Rule-based headline sentiment scoring: lexicon weights adjusted for their context.

The five heuristics and their effect sizes are those of Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model
for Sentiment Analysis of Social Media Text" (2014). A headline that triggers no rule gets the plain lexicon score.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.structs import let, make_struct
from tickerloom.operators.polarity import (
    explode_terms,
    normalise_score,
    aggregate_terms_by_row,
)

# Words that negate, intensify or dampen a sentiment word shortly after them. Any word ending in "n't" also negates.
NEGATIONS = (
    "cannot",
    "neither",
    "never",
    "no",
    "none",
    "nor",
    "not",
    "nothing",
    "rarely",
    "seldom",
    "without",
)
INTENSIFIERS = tuple(
    "deeply dramatically extremely greatly heavily highly hugely really sharply significantly steeply strongly "
    "substantially totally very".split()
)
DAMPENERS = (
    "barely",
    "hardly",
    "marginally",
    "mildly",
    "modestly",
    "partly",
    "scarcely",
    "slightly",
    "somewhat",
)
BUILT_IN_MODIFIERS = {
    word: kind
    for kind, words in (
        ("negation", NEGATIONS),
        ("intensifier", INTENSIFIERS),
        ("dampener", DAMPENERS),
    )
    for word in words
}

# Effect sizes, in units of lexicon weight or as multipliers.
BOOSTER_INCREMENT = 0.293
BOOSTER_SCALE_BY_DISTANCE = (1.0, 0.95, 0.9)
ALL_CAPS_INCREMENT = 0.733
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAMATION_STEP, EXCLAMATIONS_COUNTED = 0.292, 4
QUESTION_STEP, MANY_QUESTIONS = 0.18, 0.96

# Matches an emoticon, or a word including any internal hyphens and apostrophes.
TERM_PATTERN = r"[:;]-?[()]|\p{L}+(?:[-\x27’]\p{L}+)*+"

_ADJUSTED_WEIGHT = f"""
    sign(weight) * greatest(abs(weight) + _term.boost, 0) * IF(_term.negated, {NEGATION_FACTOR}D, 1) * _term.contrast"""
_QUESTION_MARK_COUNT = "regexp_count(headline, '[?]')"
_EMPHASIS = f"""
    {EXCLAMATION_STEP}D * least(regexp_count(headline, '!'), {EXCLAMATIONS_COUNTED})
    + CASE WHEN {_QUESTION_MARK_COUNT} > 3 THEN {MANY_QUESTIONS}D WHEN {_QUESTION_MARK_COUNT} > 1 THEN {QUESTION_STEP}D * {_QUESTION_MARK_COUNT}
           ELSE 0 END"""


def with_rule_polarity(
    rows: DataFrame, lexicon: DataFrame, modifiers: Mapping[str, str] | None = None
) -> DataFrame:
    """Add `matched_words`, `negated_words` and `polarity` to distinct rows that have a `headline`.

    `modifiers` maps additional words to "negation", "intensifier" or "dampener". A compound word that is not in the
    lexicon is split and scored by its parts.
    """
    tokens_sql = r"IF(_listed OR _term.text NOT RLIKE r'[-\x27’]', array(_term.text), split(_term.text, r'[-\x27’]'))"
    weighted_terms = (
        explode_terms(
            rows, _tokenise_with_context(BUILT_IN_MODIFIERS | dict(modifiers or {}))
        )
        .join(
            lexicon.selectExpr("token AS _entry", "true AS _listed"),
            F.expr("_term.text = _entry"),
            "left",
        )
        .selectExpr("*", f"explode_outer({tokens_sql}) AS token")
        .join(lexicon, "token", "left")
    )
    aggregated = aggregate_terms_by_row(
        weighted_terms,
        matched_words=F.expr("int(count(weight))"),
        negated_words=F.expr("int(count_if(weight IS NOT NULL AND _term.negated))"),
        _total=F.expr(f"round(coalesce(sum({_ADJUSTED_WEIGHT}), 0), 9)"),
    )
    with_emphasis = aggregated.withColumn(
        "_total", F.expr(f"_total + sign(_total) * ({_EMPHASIS})")
    )
    return with_emphasis.withColumn("polarity", normalise_score("_total")).drop(
        "_total"
    )


def _tokenise_with_context(modifiers: Mapping[str, str]) -> Column:
    """Tokenise the headline into structs with each term's lower-case `text` and the context the rules need.

    The context fields are `boost` (from preceding modifiers and all-caps emphasis), `negated`, and `contrast` (the
    multiplier for appearing before or after the first "but").
    """

    def is_modifier(term: Column, kind: str) -> Column:
        return term.isin(
            [word for word, word_kind in modifiers.items() if word_kind == kind]
        )

    def classify_term(raw_term: Column) -> Column:
        return let(
            F.lower(raw_term),
            lambda term: make_struct(
                text=term,
                shouted=(raw_term != term) & (raw_term == F.upper(term)),
                negates=is_modifier(term, "negation")
                | term.endswith("n't")
                | term.endswith("n’t"),
                degree=is_modifier(term, "intensifier").cast("int")
                - is_modifier(term, "dampener").cast("int"),
            ),
        )

    def add_context(headline: Column) -> Column:
        def annotate_term(term: Column, position: Column) -> Column:
            preceding = [
                F.get(headline.terms, position - 1 - offset)
                for offset in range(len(BOOSTER_SCALE_BY_DISTANCE))
            ]
            degree = sum(
                scale * F.coalesce(word.degree, F.lit(0))
                for word, scale in zip(preceding, BOOSTER_SCALE_BY_DISTANCE)
            )
            contrast_factor = F.when(
                position < headline.turn, BEFORE_CONTRAST
            ).otherwise(AFTER_CONTRAST)
            return make_struct(
                text=term.text,
                boost=BOOSTER_INCREMENT * degree
                + ALL_CAPS_INCREMENT
                * (term.shouted & headline.has_lower_case).cast("int"),
                negated=reduce(or_, (word.negates for word in preceding)).eqNullSafe(
                    True
                ),
                contrast=F.when(headline.turn == 0, 1.0).otherwise(contrast_factor),
            )

        return F.transform(headline.terms, annotate_term)

    def build_headline_struct(terms: Column) -> Column:
        has_lower_case = F.col("headline") != F.upper("headline")
        return make_struct(
            terms=terms,
            turn=F.array_position(terms.text, "but"),
            has_lower_case=has_lower_case,
        )

    return let(
        let(
            F.transform(
                F.regexp_extract_all("headline", F.lit(TERM_PATTERN), 0), classify_term
            ),
            build_headline_struct,
        ),
        add_context,
    )
