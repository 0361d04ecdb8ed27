"""Diagnostic queries that list the records failing a data quality check. An empty result means the check passes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import date_span
from tickerloom.functions.series import symbol_date_window, expanding_window
from tickerloom.operators.returns import filter_valid_bars, normalise_sectors
from tickerloom.operators.rows import union_all
from tickerloom.plans.marts import SYMBOL_DATE
from tickerloom.quality.checks import BAR_VIOLATION_CONDITIONS, UNACCEPTED_SECTOR
from tickerloom.sources.tables import read_table
from tickerloom.warehouse.schema import (
    BAR_VALUES,
    FUNDAMENTALS,
    NEWS_SENTIMENT,
    STOCK_PRICES,
)

FACT_DATE_COLUMNS = {
    spec.name: spec.date_column for spec in (STOCK_PRICES, FUNDAMENTALS, NEWS_SENTIMENT)
}


def find_invalid_bars(prices: DataFrame) -> DataFrame:
    """Return one row per invalid bar and violated `rule`."""
    conditions = {
        **BAR_VIOLATION_CONDITIONS,
        "null_value": " OR ".join(f"{name} IS NULL" for name in BAR_VALUES),
    }
    violated_rules_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in conditions.items()
    )
    invalid_bars = prices.where(" OR ".join(conditions.values()))
    return invalid_bars.selectExpr(
        "*", f"explode(array_compact(array({violated_rules_sql}))) AS rule"
    )


def find_bars_without_base_price(prices: DataFrame) -> DataFrame:
    """Return bars with a non-null close whose symbol's first close is null or zero.

    Few symbols are affected, so an aggregation is used to avoid sorting every symbol's price history.
    """
    symbols_without_base_price = (
        prices.groupBy("symbol")
        .agg(F.min_by("close_price", "date").alias("first_close"))
        .where("first_close IS NULL OR first_close = 0")
    )
    bars = prices.where("close_price IS NOT NULL").join(
        symbols_without_base_price, "symbol"
    )
    return bars.selectExpr(SYMBOL_DATE, "symbol", "date", "close_price", "first_close")


def find_stale_closes(prices: DataFrame, min_bars: int = 5) -> DataFrame:
    """Return runs of at least `min_bars` consecutive valid bars with the same close.

    `is_open` marks a run that includes the symbol's latest valid bar.
    """
    close_changed = F.col("close_price") != F.lag("close_price").over(
        symbol_date_window()
    )
    return (
        filter_valid_bars(prices)
        .withColumns(
            {
                "moved": close_changed,
                "is_last": F.isnull(F.lead("date").over(symbol_date_window())),
            }
        )
        .withColumn("run", F.count_if("moved").over(expanding_window()))
        .groupBy("symbol", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("bar_count"),
            F.max("close_price").alias("close_price"),
            F.expr("count_if(volume > 0) AS traded_bars"),
            F.bool_or("is_last").alias("is_open"),
        )
        .where(f"bar_count >= {min_bars}")
        .drop("run")
    )


def find_duplicate_urls(news: DataFrame) -> DataFrame:
    """Return URLs that appear in more than one row.

    `surplus_rows` counts duplicates within a symbol, as opposed to an article shared across symbols.
    """
    return (
        news.groupBy("url")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("symbol").alias("symbol_count"),
        )
        .where("row_count > 1")
        .selectExpr("*", "row_count - symbol_count AS surplus_rows")
    )


def find_orphan_symbols(
    fact_tables: Mapping[str, DataFrame], companies: DataFrame
) -> DataFrame:
    """Return each fact table's symbols that are missing from `companies`, with row counts and date ranges."""
    symbol_stats = union_all(
        df.groupBy(F.lit(name).alias("table_name"), "symbol").agg(
            F.count("*").alias("row_count"),
            *map(F.expr, date_span(FACT_DATE_COLUMNS[name])),
        )
        for name, df in fact_tables.items()
    )
    return symbol_stats.join(companies, "symbol", "left_anti").select(
        *symbol_stats.columns
    )


def invalid_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored bars with a negative price or volume, a high below the low, or a null value."""
    return find_invalid_bars(read_table(spark, data_dir, "stock_prices"))


def missing_cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that have a close but no cumulative return in the performance mart."""
    return find_bars_without_base_price(read_table(spark, data_dir, "stock_prices"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of unchanged closes, which indicate a trading halt or stale feed that row-level checks miss."""
    return find_stale_closes(read_table(spark, data_dir, "stock_prices"))


def repeated_news_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs that fail the news table's uniqueness check."""
    return find_duplicate_urls(read_table(spark, data_dir, "news_sentiment"))


def orphan_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols in prices, fundamentals and news that are missing from the company dimension."""
    fact_tables = {
        name: read_table(spark, data_dir, name) for name in FACT_DATE_COLUMNS
    }
    return find_orphan_symbols(fact_tables, read_table(spark, data_dir, "dim_metadata"))


def unaccepted_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies whose normalised sector is not an accepted value."""
    return normalise_sectors(read_table(spark, data_dir, "dim_metadata")).where(
        UNACCEPTED_SECTOR
    )
