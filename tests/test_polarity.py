"""Tests for lexicon-based and rule-based headline polarity scoring. All headlines are synthetic."""

from math import sqrt

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df
from tickerloom.analytics.news import headline_polarity, headline_polarity_rules
from tickerloom.operators.polarity import with_polarity
from tickerloom.operators.polarity_rules import with_rule_polarity
from tickerloom.sources.tables import read_table

LEXICON = [
    ("good", 2.0),
    ("bad", -1.0),
    ("routine", 0.0),
    ("sell-off", -1.5),
    (":-)", 1.0),
    ("naïve", -0.5),
]

# Expected sum of weights for each headline after applying the rules, before normalization.
EXPECTED_RAW_SCORES = {
    "": 0,
    "nothing to see!!!": 0,
    "very ROUTINE day": 0,
    "good and bad": 1.0,
    "GOOD NEWS": 2.0,
    "GOOD news": 2.733,
    "very good": 2.293,
    "very big fat good": 2 + 0.9 * 0.293,
    "slightly bad": -0.707,
    "not good": -1.48,
    "isn’t very good": -0.74 * 2.293,
    "not that it was good": 2.0,
    "good, but bad": 1.0 - 1.5,
    "bad!!!!!!": -1 - 4 * 0.292,
    "good?": 2.0,
    "good??": 2.36,
    "Naïve sell-off :-)": -1.0,
    "good-looking, bad's": 1.0,
    "filler " * 5000 + "good": 2.0,
}


def test_polarity_rules_produce_expected_scores(spark):
    headlines = make_df(
        spark, [(headline,) for headline in EXPECTED_RAW_SCORES], "headline string"
    )
    scored = with_rule_polarity(headlines, make_df(spark, LEXICON, "sentiment_lexicon"))
    expected = [
        (headline, round(total / sqrt(total**2 + 15), 4))
        for headline, total in EXPECTED_RAW_SCORES.items()
    ]
    assert_same_rows(scored.select("headline", "polarity"), expected)
    assert_same_rows(
        scored.where("negated_words > 0").select("headline"),
        [("not good",), ("isn’t very good",)],
    )


def test_rule_polarity_accepts_custom_modifiers(spark):
    headlines = make_df(spark, [("averts bad",)], "headline string")
    lexicon = make_df(spark, LEXICON, "sentiment_lexicon")
    assert (
        with_rule_polarity(headlines, lexicon, {"averts": "negation"})
        .first()
        .negated_words
        == 1
    )


@pytest.mark.parametrize("score", [with_polarity, with_rule_polarity])
def test_very_long_headline_is_scored_without_truncation(spark, score):
    """Copying the headline onto every word's row would move about 100 GB of data for this input."""
    headlines = make_df(
        spark, [("very good but not bad " * 50_000,)], "headline string"
    )
    assert (
        score(headlines, make_df(spark, LEXICON, "sentiment_lexicon"))
        .first()
        .matched_words
        == 100_000
    )


def test_rule_polarity_has_lower_mean_absolute_error_than_lexicon_polarity(
    spark, small_dir
):
    news = read_table(spark, small_dir, "news_sentiment")
    lexicon_mae, rules_mae = (
        news.join(score(spark, small_dir), "headline")
        .agg(F.expr("avg(abs(polarity - sentiment_score))"))
        .first()[0]
        for score in (headline_polarity, headline_polarity_rules)
    )
    assert rules_mae < 0.9 * lexicon_mae
