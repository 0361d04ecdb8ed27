"""Risk analytics: market beta, peer correlations, factor loadings and return quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.series import correlation, slope
from tickerloom.operators.factor import compute_leading_factor
from tickerloom.operators.peers import find_top_correlated_peers
from tickerloom.operators.returns import (
    compute_returns,
    normalise_sectors,
    filter_by_min_returns,
    with_market_return,
    with_sector,
)
from tickerloom.operators.rolling import rolling_co_moments
from tickerloom.sources.tables import read_table, read_tables

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 5000


def compute_market_regression(prices: DataFrame, window_size: int = 60) -> DataFrame:
    """Compute each symbol's rolling beta, alpha and correlation against the equal-weighted market.

    Each regression uses the symbol's last `window_size` returns.
    """
    return (
        rolling_co_moments(
            with_market_return(compute_returns(prices)),
            "market_return",
            "daily_return",
            window_size,
        )
        .withColumns({"beta": slope(), "correlation": correlation()})
        .selectExpr(
            "symbol", "date", "beta", "y_mean - beta * x_mean AS alpha", "correlation"
        )
    )


def standardise_returns(prices: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute per-symbol z-scores of daily returns as `value`, excluding symbols with too few or constant returns."""
    symbol_window = Window.partitionBy("symbol")
    return (
        filter_by_min_returns(compute_returns(prices), min_returns)
        .withColumns(
            {
                "mean": F.avg("daily_return").over(symbol_window),
                "deviation": F.stddev_samp("daily_return").over(symbol_window),
            }
        )
        .where("deviation > 1e-9")
        .selectExpr("symbol", "date", "(daily_return - mean) / deviation AS value")
    )


def estimate_return_quantiles(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Estimate daily return quantiles per sector and month, and per sector overall (null `month_start`).

    Tasks shuffle bounded-size sketches rather than raw returns, so this scales to sectors of any size.
    """
    estimates = F.percentile_approx(
        "daily_return", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_sector(compute_returns(prices), companies)
        .withColumn("month_start", F.trunc("date", "month"))
        .groupingSets([["sector", "month_start"], ["sector"]], "sector", "month_start")
        .agg(F.count("*").alias("return_count"), estimates.alias("estimates"))
        .selectExpr(
            "* EXCEPT (estimates)",
            *[f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)],
        )
    )


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling 60-day beta, alpha and correlation against the market."""
    return compute_market_regression(read_table(spark, data_dir, "stock_prices"))


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most correlated peers within its sector."""
    prices, companies = read_tables(spark, data_dir, "stock_prices", "dim_metadata")
    return find_top_correlated_peers(
        compute_returns(prices), normalise_sectors(companies.where("sector != ''"))
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the leading common factor of daily returns."""
    return compute_leading_factor(
        standardise_returns(read_table(spark, data_dir, "stock_prices"))
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles (historical value at risk) and median of each sector's daily returns."""
    return estimate_return_quantiles(
        *read_tables(spark, data_dir, "stock_prices", "dim_metadata")
    )
