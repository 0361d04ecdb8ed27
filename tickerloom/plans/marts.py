"""Transformations for the enriched price table and the five marts.

They use the stored bars as is, including invalid ones: a null or zero divisor yields null, and negative closes are
included. The data quality checks report such bars; they are not filtered out here.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import calendar_attributes
from tickerloom.functions.series import (
    symbol_date_window,
    close_to_close_return,
    growth,
    rolling_window,
    expanding_window,
)
from tickerloom.operators.joins import join_calendar
from tickerloom.sources.filings import METRICS

# Maps each macro series ID used in the marts to its output column.
INDICATORS = {
    "FEDFUNDS": "fed_funds_rate",
    "CPIAUCSL": "cpi",
    "T10Y2Y": "yield_curve_spread",
    "UNRATE": "unemployment_rate",
}

SYMBOL_DATE = "concat(symbol, '_', string(date)) AS symbol_date"
LONGEST_WINDOW = 21


def enrich_prices(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Enrich each bar with company metadata, calendar attributes, its daily return and its symbol's first close.

    Calendar attributes are derived from the date, so they need no join.
    """
    series = prices.drop("loaded_at").select(
        "*",
        F.round(close_to_close_return(), 6).alias("daily_return"),
        F.first("close_price").over(expanding_window()).alias("first_close"),
    )
    return series.join(companies.drop("loaded_at"), "symbol", "left").select(
        "*", *calendar_attributes()
    )


def rolling_indicators() -> list[Column]:
    """Return the 5- and 20-bar simple moving averages of the close and the 21-bar volatility of `daily_return`."""
    return [
        F.avg("close_price").over(rolling_window(5)).alias("sma_5"),
        F.avg("close_price").over(rolling_window(20)).alias("sma_20"),
        F.stddev_samp("daily_return")
        .over(rolling_window(LONGEST_WINDOW))
        .alias("volatility_21"),
    ]


def daily_performance(enriched: DataFrame, *carried: str) -> DataFrame:
    """Return the daily return, moving averages, volatility and cumulative return per symbol and date.

    Any `carried` columns are passed through unchanged.
    """
    return enriched.select(
        F.expr(SYMBOL_DATE),
        "symbol",
        "date",
        "company_name",
        "sector",
        "close_price",
        "daily_return",
        *rolling_indicators(),
        F.round(growth("close_price", "first_close"), 6).alias("cumulative_return"),
        *carried,
    )


def incremental_daily_performance(enriched: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the `daily_performance` rows after each symbol's high-water mark, or all rows for a symbol without one.

    Rolling values are computed over the new rows plus a 20-row lookback, and only then filtered. Filtering first
    would restart every rolling window at the high-water mark.
    """
    last_affected_date = F.lead("date", LONGEST_WINDOW - 1).over(symbol_date_window())
    with_lookback = (
        enriched.join(marks, "symbol", "left")
        .withColumn("reach", last_affected_date)
        .where("mark IS NULL OR reach IS NULL OR reach > mark")
    )
    return (
        daily_performance(with_lookback, "mark")
        .where("mark IS NULL OR date > mark")
        .drop("mark")
    )


def sector_volumes(enriched: DataFrame) -> DataFrame:
    """Aggregate total volume and mean return per sector and trading day. Symbols with a null sector form one group."""
    return enriched.groupBy("sector", "date").agg(
        F.sum("volume").alias("total_volume"),
        F.avg("daily_return").alias("avg_daily_return"),
    )


def pivot_metrics_by_period(fundamentals: DataFrame) -> DataFrame:
    """Pivot the five metrics into columns, with one row per symbol, reporting period and form type."""
    return fundamentals.groupBy("symbol", "period_end_date", "form_type").agg(
        *[
            F.expr(f"max(value) FILTER (WHERE metric = '{metric}') AS {metric}")
            for metric in METRICS.values()
        ]
    )


def fundamental_ratios(fundamentals: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each period's metrics, debt to assets and revenue growth since the previous report of its form type."""
    previous_revenue_sql = (
        "lag(revenue) OVER (PARTITION BY symbol, form_type ORDER BY period_end_date)"
    )
    return (
        pivot_metrics_by_period(fundamentals)
        .join(companies, "symbol", "left")
        .selectExpr(
            "*",
            f"round(try_divide(revenue, {previous_revenue_sql}) - 1, 4) AS revenue_yoy_growth",
            "round(try_divide(long_term_debt, total_assets), 4) AS debt_to_assets",
        )
    )


def pivot_indicators_by_date(
    macros: DataFrame, indicators: Mapping[str, str] = INDICATORS
) -> DataFrame:
    """Pivot the indicators into columns, with one row per date. Duplicate observations resolve to the maximum."""
    series_id = F.col("series_id")
    columns = [
        F.max(F.when(series_id == name, F.col("value"))).alias(column)
        for name, column in indicators.items()
    ]
    return macros.where(series_id.isin(*indicators)).groupBy("date").agg(*columns)


def macro_overlay(
    enriched: DataFrame, macros: DataFrame, indicators: Mapping[str, str] = INDICATORS
) -> DataFrame:
    """Left join each trading day's close and return to the macro indicators on the exact date (no forward fill)."""
    daily_prices = enriched.select(
        "symbol", "date", "sector", "daily_return", "close_price"
    )
    return join_calendar(
        daily_prices, pivot_indicators_by_date(macros, indicators), "left"
    )


def sentiment_and_returns(news: DataFrame, enriched: DataFrame) -> DataFrame:
    """Join the mean headline sentiment per symbol and date to the same-day and next-trading-day returns."""
    sentiment = news.groupBy("symbol", "date").agg(
        F.avg("sentiment_score").alias("avg_sentiment_score"),
        F.count("*").alias("headline_count"),
    )
    next_return = (
        F.lead("daily_return").over(symbol_date_window()).alias("next_day_return")
    )
    returns = enriched.select(
        "symbol", "date", "sector", "daily_return", "close_price", next_return
    )
    return sentiment.join(returns, ["symbol", "date"], "left")
