"""Stock volatility forecasting over the next 21 trading days.

Volatility is persistent but reverts to a stock-specific mean, so the forecast combines mean absolute returns over a
week, a month and the full history, following Corsi's heterogeneous autoregressive (HAR) model (2009).
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.series import (
    symbol_date_window,
    rolling_window,
    expanding_window,
)
from tickerloom.learning.training import HOLD_OUT_FROM, make_fallback_model
from tickerloom.operators.returns import compute_returns
from tickerloom.session import materialize, new_scratch_path
from tickerloom.sources.tables import read_table

HORIZON = 21
FEATURES = ("weekly_move", "monthly_move", "usual_move")

# Clip the features and label: one bad tick inflates a month's volatility but has no predictive value for the next.
MAX_ABS_RETURN = 0.25
MAX_VOLATILITY = 0.15


def build_volatility_examples(prices: DataFrame) -> DataFrame:
    """Build one example per bar with a full month of trailing returns; `future_volatility` is null in the last month."""
    abs_return = F.expr(f"least(abs(daily_return), {MAX_ABS_RETURN})")
    features = compute_returns(prices).select(
        "symbol",
        "date",
        F.row_number().over(symbol_date_window()).alias("return_number"),
        F.stddev_samp("daily_return")
        .over(rolling_window(HORIZON))
        .alias("past_volatility"),
        F.avg(abs_return).over(rolling_window(5)).alias("weekly_move"),
        F.avg(abs_return).over(rolling_window(HORIZON)).alias("monthly_move"),
        F.avg(abs_return).over(expanding_window()).alias("usual_move"),
    )
    return features.where(f"return_number >= {HORIZON}").withColumns(
        {
            "future_volatility": F.lead("past_volatility", HORIZON).over(
                symbol_date_window()
            ),
            "known_on": F.lead("date", HORIZON).over(symbol_date_window()),
        }
    )


def train_forecaster(examples: DataFrame) -> PipelineModel:
    """Fit a least-squares linear regression, which needs only a single pass over the examples."""
    if examples.isEmpty():
        return make_fallback_model("past_volatility AS prediction")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    labelled = examples.selectExpr(
        "*", f"least(future_volatility, {MAX_VOLATILITY}) AS label"
    )
    return Pipeline(
        stages=[assembler, LinearRegression(solver="normal", regParam=1e-6)]
    ).fit(labelled)


def forecast_volatility(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return a non-negative `forecast` for each example."""
    return model.transform(examples).selectExpr(
        "symbol",
        "date",
        "past_volatility",
        "future_volatility",
        "greatest(prediction, 0) AS forecast",
    )


def evaluate_forecaster(
    prices: DataFrame, model_dir: str, hold_out_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Train on the labels known before `hold_out_from`, save the model, and forecast the holdout period."""
    examples = materialize(
        build_volatility_examples(prices).where("known_on IS NOT NULL")
    )
    model = train_forecaster(examples.where(F.col("known_on") < hold_out_from))
    model.save(model_dir)
    return forecast_volatility(model, examples.where(F.col("date") >= hold_out_from))


def volatility_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past, forecast and realised volatility for the holdout period."""
    return evaluate_forecaster(
        read_table(spark, data_dir, "stock_prices"),
        new_scratch_path(spark, "volatility-model"),
    )
