"""Backtest a daily long-short news sentiment strategy on stored historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.series import symbol_date_window, growth
from tickerloom.operators.articles import aggregate_daily_news, deduplicate_articles
from tickerloom.operators.joins import join_calendar
from tickerloom.operators.returns import filter_valid_bars
from tickerloom.session import materialize
from tickerloom.sources.tables import read_tables
from tickerloom.warehouse.schema import TableSpec
from tickerloom.warehouse.store import Warehouse

# Weights are zero on days when the signals' total absolute deviation from the mean is below this threshold.
SPREAD_EPSILON = 1e-9

STRATEGY_POSITIONS = TableSpec(
    "strategy_positions",
    dict(
        date="date",
        symbol="string",
        signal="double",
        weight="double",
        next_return="double",
    ),
    key=("date", "symbol"),
    date_column="date",
    period="month",
)


def compute_sentiment_signals(
    news: DataFrame, prices: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Compute mean sentiment and next-close return for valid bars with news in the preceding `lookback_days` days.

    Bars and daily news aggregates are unioned into one time series per symbol. Same-day news is excluded to avoid
    look-ahead bias, since it may be published after the close.
    """
    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    next_return = growth(
        F.lead("close_price").over(symbol_date_window()), "close_price"
    )
    return (
        filter_valid_bars(prices)
        .select("symbol", "date", "close_price")
        .unionByName(
            aggregate_daily_news(deduplicate_articles(news)), allowMissingColumns=True
        )
        .withColumn(
            "signal",
            F.sum("score_sum").over(lookback_window)
            / F.sum("articles").over(lookback_window),
        )
        .where("close_price IS NOT NULL")
        .select("date", "symbol", "signal", next_return.alias("next_return"))
        .where("signal IS NOT NULL")
    )


def compute_long_short_positions(signals: DataFrame) -> DataFrame:
    """Add `weight`: the signal minus the daily mean, normalised so that each day's absolute weights sum to 1."""
    signals = materialize(signals)
    daily_means = signals.groupBy("date").agg(F.avg("signal").alias("mean"))
    centred_signals = join_calendar(signals, daily_means).withColumn(
        "lead", F.col("signal") - F.col("mean")
    )
    daily_dispersion = centred_signals.groupBy("date").agg(
        F.sum(F.abs("lead")).alias("spread")
    )
    weight_expr = f"IF(spread < {SPREAD_EPSILON}, 0, lead / spread) AS weight"
    return join_calendar(centred_signals, daily_dispersion).selectExpr(
        *signals.columns, weight_expr
    )


def compute_daily_pnl(
    positions: DataFrame, prices: DataFrame, cost_rate: float = 0.001
) -> DataFrame:
    """Compute each trading day's gross return, turnover and profit net of `cost_rate` per unit of turnover.

    Each position opens on its date and closes on the next trading day. Turnover is measured after netting the
    opening and closing legs per symbol and date.
    """
    date_window = Window.orderBy("date")
    calendar = (
        filter_valid_bars(prices)
        .select("date")
        .distinct()
        .withColumn("next_date", F.lead("date").over(date_window))
    )
    legs_expr = "stack(2, date, weight, 1, weight * next_return, next_date, -weight, 0, 0D) AS (date, change, held, gain)"
    daily_totals = (
        join_calendar(positions, calendar)
        .selectExpr("symbol", legs_expr)
        .groupBy("date", "symbol")
        .agg(*(F.sum(name).alias(name) for name in ("change", "held", "gain")))
        .groupBy("date")
        .agg(
            F.sum("held").alias("held"),
            F.sum("gain").alias("gain"),
            F.sum(F.abs("change")).alias("traded"),
        )
    )
    return (
        join_calendar(calendar, daily_totals, "left")
        .selectExpr(
            "date",
            "coalesce(held, 0) AS signal_count",
            "coalesce(gain, 0) AS gross_return",
            "coalesce(traded, 0) AS turnover",
        )
        .withColumn("net_return", F.col("gross_return") - cost_rate * F.col("turnover"))
        .withColumn("cumulative_profit", F.sum("net_return").over(date_window))
    )


def backtest_sentiment(
    warehouse: Warehouse, news: DataFrame, prices: DataFrame
) -> DataFrame:
    """Overwrite the strategy positions table and return the daily P&L."""
    positions = warehouse.table(STRATEGY_POSITIONS).overwrite(
        compute_long_short_positions(compute_sentiment_signals(news, prices))
    )
    return compute_daily_pnl(positions, prices)


def sentiment_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return, turnover and profit for a long-short strategy on trailing 7-day news sentiment."""
    return backtest_sentiment(
        Warehouse.scratch(spark),
        *read_tables(spark, data_dir, "news_sentiment", "stock_prices"),
    )
