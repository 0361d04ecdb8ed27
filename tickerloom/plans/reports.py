"""Reports defined in Spark SQL files, with `{stock_prices}` as a placeholder for the price table."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.tables import read_table

REPORTS = ("sma", "daily_returns", "volatility", "cumulative_return")


def run_report(name: str, prices: DataFrame) -> DataFrame:
    """Run the SQL report `name` against `prices`, returning one row per bar."""
    query = (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return prices.sparkSession.sql(query, stock_prices=prices)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's previous close and simple daily return."""
    return run_report("daily_returns", read_table(spark, data_dir, "stock_prices"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5- and 20-bar simple moving averages of the close price."""
    return run_report("sma", read_table(spark, data_dir, "stock_prices"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 21-bar rolling standard deviation of daily returns."""
    return run_report("volatility", read_table(spark, data_dir, "stock_prices"))


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's cumulative return since its symbol's earliest stored date."""
    return run_report("cumulative_return", read_table(spark, data_dir, "stock_prices"))
