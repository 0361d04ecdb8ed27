"""Headline sentiment model trained on existing sentiment scores."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.learning.training import (
    HOLD_OUT_FROM,
    make_sql_stage,
    make_fallback_model,
)
from tickerloom.operators.polarity import NORMALISATION_ALPHA
from tickerloom.operators.polarity_rules import NEGATIONS
from tickerloom.operators.rows import spread
from tickerloom.session import materialize, new_scratch_path
from tickerloom.sources.tables import read_table

NUM_HASH_FEATURES = 2**16

# Floor on the denominator when inverting the normalisation, so that scores of exactly -1 or 1 give finite labels.
MIN_SATURATION_MARGIN = 0.02

# Merge each negation and the next word into one token, so that "not strong" gets its own weight.
_TOKENS_EXPR = rf"""regexp_extract_all(
    regexp_replace(lower(headline), r'\b({"|".join(NEGATIONS)})\s+', 'not_'), r'[\p{{L}}_]+', 0) AS words"""


def train_scorer(news: DataFrame) -> PipelineModel:
    """Fit a ridge regression on hashed term frequencies.

    Scores saturate towards -1 and 1 while token weights are additive, so the label is the unnormalised score.
    """
    tokenizer = make_sql_stage(_TOKENS_EXPR)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    label_sql = f"sentiment_score * sqrt({NORMALISATION_ALPHA} / greatest(1 - pow(sentiment_score, 2), {MIN_SATURATION_MARGIN})) AS label"
    labelled_headlines = spread(news.selectExpr("headline", label_sql), "headline")
    examples = materialize(
        hashing_tf.transform(tokenizer.transform(labelled_headlines)).select(
            "features", "label"
        )
    )
    if examples.isEmpty():
        return make_fallback_model("0D AS prediction")
    return PipelineModel(
        [
            tokenizer,
            hashing_tf,
            LinearRegression(regParam=0.05, maxIter=15, tol=1e-3).fit(examples),
        ]
    )


def score_headlines(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a `predicted_score` between -1 and 1 for each row's `headline`."""
    score_sql = f"prediction / sqrt(prediction * prediction + {NORMALISATION_ALPHA}) AS predicted_score"
    return model.transform(df).selectExpr(*df.columns, score_sql)


def evaluate_scorer(
    news: DataFrame, model_dir: str, hold_out_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Train on rows before `hold_out_from`, save the model, and score the holdout set.

    Returns the predicted score and mean actual score of each holdout headline.
    """
    is_holdout = F.col("date") >= hold_out_from
    model = train_scorer(news.where(~is_holdout))
    model.save(model_dir)
    holdout_headlines = (
        news.where(is_holdout)
        .groupBy("headline")
        .agg(F.avg("sentiment_score").alias("actual_score"))
    )
    return score_headlines(model, holdout_headlines)


def headline_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted sentiment scores of the headlines in the holdout set."""
    return evaluate_scorer(
        read_table(spark, data_dir, "news_sentiment"),
        new_scratch_path(spark, "headline-model"),
    )
