"""Price coverage per symbol against the trading calendar, defined as all dates with a bar for any symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.series import symbol_date_window
from tickerloom.operators.joins import join_calendar
from tickerloom.operators.returns import filter_valid_bars
from tickerloom.sources.tables import read_table


def build_trading_calendar(prices: DataFrame) -> DataFrame:
    """Return each trading day with its `day_number`, adjacent trading days, and the calendar's end date and length.

    The unpartitioned windows process only one row per date, regardless of the input table's size.
    """
    return (
        prices.select("date")
        .distinct()
        .selectExpr(
            "date",
            "row_number() OVER (ORDER BY date) AS day_number",
            "lag(date) OVER (ORDER BY date) AS day_before",
            "lead(date) OVER (ORDER BY date) AS day_after",
            "max(date) OVER () AS last_day",
            "count(*) OVER () AS day_count",
        )
    )


def find_trading_gaps(prices: DataFrame) -> DataFrame:
    """Return ranges of missing trading days after each symbol's first bar. Open gaps extend to the calendar's end."""
    next_bar = F.lead(F.struct("day_number", "day_before")).over(symbol_date_window())
    return (
        join_calendar(
            prices.select("symbol", "date").repartition("symbol"),
            build_trading_calendar(prices),
        )
        .withColumn("following", next_bar)
        .selectExpr(
            "symbol",
            "day_after AS gap_start",
            "coalesce(following.day_before, last_day) AS gap_end",
            "coalesce(following.day_number - 1, day_count) - day_number AS missing_days",
            "following IS NULL AS is_open",
        )
        .where("missing_days > 0")
    )


def forward_fill_closes(prices: DataFrame) -> DataFrame:
    """Forward-fill valid closes, returning one row per symbol and trading day from its first to its last valid bar."""
    calendar = build_trading_calendar(prices).select("date", "day_number")
    bars = filter_valid_bars(prices).select("symbol", "date", "close_price")
    return (
        join_calendar(bars, calendar)
        .withColumn("next_number", F.lead("day_number").over(symbol_date_window()))
        .selectExpr(
            "*",
            "explode(sequence(0, coalesce(next_number - day_number - 1, 0))) AS days_carried",
        )
        .selectExpr(
            "symbol",
            "close_price",
            "date AS source_date",
            "days_carried",
            "day_number + days_carried AS day_number",
        )
        .join(F.broadcast(calendar), "day_number")
        .select("symbol", "date", "close_price", "source_date", "days_carried")
    )


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing trading days to backfill for each symbol."""
    return find_trading_gaps(read_table(spark, data_dir, "stock_prices"))


def filled_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all symbols to the trading calendar, forward-filling the last valid close over missing or invalid bars."""
    return forward_fill_closes(read_table(spark, data_dir, "stock_prices"))
