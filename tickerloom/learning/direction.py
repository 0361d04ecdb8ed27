"""Classifier that uses news and recent prices to predict whether a stock closes higher on its next trading day."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.series import symbol_date_window, rolling_window
from tickerloom.learning.training import HOLD_OUT_FROM, make_fallback_model
from tickerloom.operators.articles import aggregate_daily_news
from tickerloom.operators.returns import with_returns
from tickerloom.session import materialize, new_scratch_path
from tickerloom.sources.tables import read_tables

FEATURES = (
    "sentiment",
    "weight_of_news",
    "recent_sentiment",
    "attention",
    "move",
    "recent_move",
)

# Larger daily returns are mostly bad prints and splits, and are clipped so that they do not dominate the fit.
MAX_ABS_RETURN = 0.2


def build_direction_examples(news: DataFrame, prices: DataFrame) -> DataFrame:
    """Build one example per valid bar with same-day news, with point-in-time features and the label if known."""
    bars = with_returns(prices).select(
        "symbol",
        "date",
        F.expr(
            f"least(greatest(coalesce(daily_return, 0), -{MAX_ABS_RETURN}), {MAX_ABS_RETURN}) AS move"
        ),
        F.lead("date").over(symbol_date_window()).alias("next_date"),
        (F.lead("close_price").over(symbol_date_window()) > F.col("close_price")).alias(
            "went_up"
        ),
    )
    week_window = rolling_window(5)
    return (
        bars.join(aggregate_daily_news(news), ["symbol", "date"], "left")
        .select(
            *bars.columns,
            F.expr("score_sum / articles AS sentiment"),
            F.expr("score_sum / (articles + 2) AS weight_of_news"),
            (
                F.sum("score_sum").over(week_window)
                / F.sum("articles").over(week_window)
            ).alias("recent_sentiment"),
            F.log("articles").alias("attention"),
            F.avg("move").over(week_window).alias("recent_move"),
        )
        .where("sentiment IS NOT NULL")
    )


def train_direction(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression, or return a constant fallback model if either class is missing."""
    if examples.select("went_up").distinct().count() < 2:
        return make_fallback_model("0.5D AS probability_up")
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        examples.withColumn("label", F.col("went_up").cast("double"))
    )


def predict_direction(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict `probability_up` for each example."""
    predictions = model.transform(examples)
    if "probability" in predictions.columns:
        predictions = predictions.withColumn(
            "probability_up", vector_to_array("probability")[1]
        )
    return predictions.select("symbol", "date", "went_up", "probability_up")


def evaluate_direction(
    news: DataFrame,
    prices: DataFrame,
    model_dir: str,
    hold_out_from: date = HOLD_OUT_FROM,
) -> DataFrame:
    """Train on labels known before `hold_out_from`, save the model, and return predictions for the holdout set."""
    examples = materialize(
        build_direction_examples(news, prices).where("went_up IS NOT NULL")
    )
    model = train_direction(examples.where(F.col("next_date") < hold_out_from))
    model.save(model_dir)
    return predict_direction(model, examples.where(F.col("date") >= hold_out_from))


def next_day_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of a higher next close and the actual outcome for the holdout set."""
    news, prices = read_tables(spark, data_dir, "news_sentiment", "stock_prices")
    return evaluate_direction(news, prices, new_scratch_path(spark, "direction-model"))
