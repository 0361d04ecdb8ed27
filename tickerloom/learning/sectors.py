"""Sector classification based on the similarity of a company's returns to those of labelled companies.

After removing the market return, the common component of a sector's returns is the sector factor. Each symbol is
assigned the sector with the most similar factor. Symbols are compared only with sectors, never pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.operators.joins import join_calendar
from tickerloom.operators.ranking import with_position
from tickerloom.operators.returns import (
    compute_returns,
    filter_by_min_returns,
    with_market_return,
    with_sector,
)
from tickerloom.quality.checks import ACCEPTED_SECTORS
from tickerloom.session import materialize
from tickerloom.sources.tables import read_tables

HOLD_OUT_EVERY = 5

# Daily returns are clipped to this magnitude, since larger ones are mostly bad ticks or stock splits.
MAX_ABS_RETURN = 0.15


def compute_residual_returns(prices: DataFrame, min_returns: int = 60) -> DataFrame:
    """Regress each symbol's returns on the market and return the `residual`, scaled to unit variance."""
    clipped_return = f"least(greatest(daily_return, -{MAX_ABS_RETURN}), {MAX_ABS_RETURN}) AS daily_return"
    returns = filter_by_min_returns(compute_returns(prices), min_returns).selectExpr(
        "symbol", "date", clipped_return
    )
    symbol_window = Window.partitionBy("symbol")
    beta = F.coalesce(
        F.regr_slope("daily_return", "market_return").over(symbol_window), F.lit(0)
    )
    return (
        with_market_return(returns)
        .withColumn("residual", F.col("daily_return") - beta * F.col("market_return"))
        .withColumn("size", F.stddev_pop("residual").over(symbol_window))
        .selectExpr("symbol", "date", "IF(size > 1e-9, residual / size, 0) AS residual")
    )


def assign_train_test_split(symbols: DataFrame, companies: DataFrame) -> DataFrame:
    """Add `known_sector` and `role`. Of the symbols with an accepted sector, every fifth is "test", the rest "train"."""
    symbol_sectors = with_sector(symbols, companies).selectExpr(
        "symbol", f"IF(sector IN {ACCEPTED_SECTORS}, sector, NULL) AS known_sector"
    )
    ranked = with_position(
        symbol_sectors.selectExpr("*", "known_sector IS NULL AS unlabelled"),
        ["unlabelled"],
        ["symbol"],
    )
    role_expr = f"IF(unlabelled, 'unlabelled', IF((rows_before + 1) % {HOLD_OUT_EVERY} = 0, 'test', 'train'))"
    return ranked.selectExpr("symbol", f"{role_expr} AS role", "known_sector")


def predict_nearest_sector(residuals: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each symbol's `predicted_sector`, by cosine similarity to each labelled sector's summed residuals."""
    factors = (
        residuals.join(labels, "symbol")
        .groupBy("known_sector", "date")
        .agg(F.sum("residual").alias("factor"))
    )
    return (
        join_calendar(residuals, factors)
        .groupBy("symbol", "known_sector")
        .agg(
            F.expr(
                "coalesce(try_divide(sum(residual * factor), sqrt(sum(factor * factor))), 0) AS similarity"
            )
        )
        .groupBy("symbol")
        .agg(
            F.expr(
                "max(struct(round(similarity, 9), known_sector)).known_sector AS predicted_sector"
            )
        )
    )


def predict_sectors(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Predict each symbol's sector from the training set, falling back to its most common sector if no dates overlap."""
    residuals = materialize(compute_residual_returns(prices))
    splits = materialize(
        assign_train_test_split(residuals.select("symbol").distinct(), companies)
    )
    train_labels = splits.where("role = 'train'")
    most_common_sector = train_labels.agg(
        F.mode("known_sector", deterministic=True)
    ).scalar()
    return splits.join(
        predict_nearest_sector(residuals, train_labels), "symbol", "left"
    ).withColumn("predicted_sector", F.coalesce("predicted_sector", most_common_sector))


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted sector and the known sector, if any, for each symbol with enough returns."""
    return predict_sectors(
        *read_tables(spark, data_dir, "stock_prices", "dim_metadata")
    )
