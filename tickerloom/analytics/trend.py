"""Per-symbol price trend analytics. Each analysis requires a single shuffle, by symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.series import (
    symbol_date_window,
    growth,
    rolling_window,
    expanding_window,
)
from tickerloom.operators.batches import map_histories
from tickerloom.operators.returns import filter_valid_bars
from tickerloom.sources.tables import read_table

GRAINS = ("week", "month", "quarter", "year")

# Averages within this tolerance count as equal, so rounding error cannot trigger false crossovers on a flat price.
CROSSOVER_TOLERANCE = 1e-7


def roll_up_bars(prices: DataFrame) -> DataFrame:
    """Aggregate daily bars into one bar per symbol and calendar week, month, quarter and year.

    Weeks start on Monday, partial periods are included, and nulls are ignored.
    """
    stack_args = ", ".join(f"'{grain}', trunc(date, '{grain}')" for grain in GRAINS)
    return (
        filter_valid_bars(prices)
        .repartition("symbol")
        .selectExpr("*", f"stack({len(GRAINS)}, {stack_args}) AS (grain, period_start)")
        .groupBy("symbol", "grain", "period_start")
        .agg(
            F.expr(
                "min_by(open_price, date) FILTER (WHERE open_price IS NOT NULL) AS open_price"
            ),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close_price", "date").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("trading_days"),
        )
    )


def find_crossovers(prices: DataFrame) -> DataFrame:
    """Find bars where the 5-bar SMA crosses the 20-bar SMA, along with the return until the next crossover.

    Only bars with a full 20-bar window are considered.
    """
    moving_averages = filter_valid_bars(prices).withColumns(
        {
            "bar_number": F.row_number().over(symbol_date_window()),
            "sma_5": F.avg("close_price").over(rolling_window(5)),
            "sma_20": F.avg("close_price").over(rolling_window(20)),
        }
    )
    return (
        moving_averages.where("bar_number >= 20")
        .withColumn(
            "direction",
            F.expr(f"IF(sma_5 - sma_20 > {CROSSOVER_TOLERANCE}, 'up', 'down')"),
        )
        .withColumn("before", F.lag("direction").over(symbol_date_window()))
        .where("direction != before")
        .withColumn(
            "return_to_next",
            growth(F.lead("close_price").over(symbol_date_window()), "close_price"),
        )
        .select(
            "symbol",
            "date",
            "direction",
            "close_price",
            "sma_5",
            "sma_20",
            "return_to_next",
        )
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates.

    Tied peaks or troughs resolve to the earliest date. If the close never declines, the drawdown is 0 with null dates.
    """
    peak_candidate = F.expr("struct(close_price, -unix_date(date) AS age, date)")
    drawdown = F.expr("struct(close_price / peak.close_price - 1 AS depth, date, peak)")
    is_recovered = "date > trough.date AND close_price >= trough.peak.close_price"
    return (
        filter_valid_bars(prices)
        .withColumn("peak", F.max(peak_candidate).over(expanding_window()))
        .withColumn("trough", F.min(drawdown).over(Window.partitionBy("symbol")))
        .withColumn("trough", F.expr("IF(trough.depth < 0, trough, NULL)"))
        .groupBy("symbol")
        .agg(
            F.expr("coalesce(min(trough.depth), 0) AS max_drawdown"),
            F.min("trough.peak.date").alias("peak_date"),
            F.min("trough.date").alias("trough_date"),
            F.expr(f"min(date) FILTER (WHERE {is_recovered}) AS recovery_date"),
        )
    )


def compute_macd(prices: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar EMAs of the close, their difference (`macd`) and its 9-bar EMA (`signal_line`).

    An EMA is recursive and cannot be expressed as a window frame, so it is computed in pandas.
    """

    def add_macd_columns(batches):
        for pdf in batches:
            symbol_codes = pdf["symbol"].factorize()[0]

            def compute_ema(values, span, symbol_codes=symbol_codes):
                return (
                    values.groupby(symbol_codes)
                    .ewm(span=span, adjust=False)
                    .mean()
                    .droplevel(0)
                )

            fast = compute_ema(pdf["close_price"], 12)
            slow = compute_ema(pdf["close_price"], 26)
            yield pdf.assign(
                ema_12=fast,
                ema_26=slow,
                macd=fast - slow,
                signal_line=compute_ema(fast - slow, 9),
            )

    return map_histories(
        filter_valid_bars(prices).select("symbol", "date", "close_price"),
        add_macd_columns,
        "symbol string, date date, close_price double, ema_12 double, ema_26 double, macd double, signal_line double",
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily bars to weekly, monthly, quarterly and yearly bars."""
    return roll_up_bars(read_table(spark, data_dir, "stock_prices"))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which the 5-day simple moving average (SMA) crosses the 20-day SMA."""
    return find_crossovers(read_table(spark, data_dir, "stock_prices"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return compute_max_drawdowns(read_table(spark, data_dir, "stock_prices"))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and the signal line over each symbol's full closing price history."""
    return compute_macd(read_table(spark, data_dir, "stock_prices"))
