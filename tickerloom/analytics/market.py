"""Cross-sectional analytics. A date or sector can have any number of symbols, so neither is sorted in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import lag_months
from tickerloom.functions.series import symbol_date_window
from tickerloom.operators.ranking import with_position
from tickerloom.operators.returns import (
    filter_valid_bars,
    compute_returns,
    with_returns,
    with_sector,
)
from tickerloom.operators.rolling import with_trailing_extremes
from tickerloom.operators.rows import top_n_per_key
from tickerloom.sources.tables import read_table, read_tables

DAYS_IN_52_WEEKS = 364


def find_top_movers(
    prices: DataFrame, companies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` gainers and losers per day, breaking ties by ascending symbol.

    Company names are joined after the top-N filter to keep the join small.
    """
    movers = compute_returns(prices).where("daily_return != 0")
    movers = movers.selectExpr(
        "*",
        "IF(daily_return > 0, 'gainer', 'loser') AS side",
        "abs(daily_return) AS size",
    )
    return (
        top_n_per_key(movers, ["date", "side"], [F.desc("size"), "symbol"], top_n)
        .join(companies, "symbol", "left")
        .select(
            "date",
            "side",
            "place",
            "symbol",
            "company_name",
            "close_price",
            "daily_return",
        )
    )


def compute_market_breadth(prices: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, unchanged symbols, 52-week highs and lows, and the advance-decline line."""
    bars = filter_valid_bars(prices).withColumn(
        "before", F.lag("close_price").over(symbol_date_window())
    )
    daily_counts = (
        with_trailing_extremes(bars, "close_price", DAYS_IN_52_WEEKS)
        .groupBy("date")
        .agg(
            F.expr("count_if(close_price > before) AS advancers"),
            F.expr("count_if(close_price < before) AS decliners"),
            F.expr("count_if(close_price = before) AS unchanged"),
            F.expr("count_if(close_price > trailing_high) AS new_highs"),
            F.expr("count_if(close_price < trailing_low) AS new_lows"),
        )
    )
    # The unpartitioned window is safe because its input has only one row per day.
    return daily_counts.selectExpr(
        "*", "sum(advancers - decliners) OVER (ORDER BY date) AS advance_decline_line"
    )


def compute_equal_weighted_index(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Compound each sector's mean daily return into an index with a base value of 100."""
    sector_returns = (
        with_sector(compute_returns(prices), companies)
        .groupBy("sector", "date")
        .agg(F.count("*").alias("members"), F.avg("daily_return").alias("mean_return"))
    )
    cumulative_window = Window.partitionBy("sector").orderBy("date")
    return sector_returns.withColumn(
        "index_level", 100 * F.product(1 + F.col("mean_return")).over(cumulative_window)
    )


def build_momentum_portfolios(prices: DataFrame) -> DataFrame:
    """Bucket symbols into monthly quintiles by prior six-month return and compute each quintile's mean return.

    Quintile 1 has the lowest momentum, and ties are broken by symbol. A symbol is eligible in month t if it has a
    close in months t, t-1 and t-7.
    """
    entry_close_sql = lag_months("close", 1, "symbol")
    base_close_sql = lag_months("close", 7, "symbol")
    monthly_momentum = (
        filter_valid_bars(prices)
        .groupBy("symbol", F.trunc("date", "month").alias("month_start"))
        .agg(F.max_by("close_price", "date").alias("close"))
        .selectExpr("*", f"{entry_close_sql} AS entry", f"{base_close_sql} AS origin")
        .selectExpr(
            "symbol",
            "month_start",
            "entry / origin - 1 AS momentum",
            "close / entry - 1 AS outcome",
        )
        .where("momentum IS NOT NULL")
    )
    return (
        with_position(monthly_momentum, ["month_start"], ["momentum", "symbol"])
        .groupBy(
            "month_start", F.expr("int(5 * rows_before div group_rows) + 1 AS quintile")
        )
        .agg(
            F.count("*").alias("members"),
            F.avg("momentum").alias("mean_momentum"),
            F.avg("outcome").alias("mean_return"),
        )
    )


def roll_up_trading_activity(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Roll up trading activity by sector, year and quarter, with subtotals and a grand total.

    Each symbol belongs to one sector, so flagging its first quarter in each year and its first quarter overall makes
    the distinct symbol counts exact and additive.
    """
    quarterly_activity = (
        with_returns(prices)
        .groupBy(
            "symbol", F.year("date").alias("year"), F.quarter("date").alias("quarter")
        )
        .agg(
            F.count("*").alias("bars"),
            F.expr("sum(greatest(volume, 0)) AS shares"),
            F.expr("sum(close_price * greatest(volume, 0)) AS value"),
            F.sum("daily_return").alias("return_sum"),
            F.count("daily_return").alias("returns"),
        )
        .selectExpr(
            "*",
            "lag(year) OVER (PARTITION BY symbol ORDER BY year, quarter) AS year_before",
        )
        .selectExpr(
            "*",
            "year_before IS NULL AS opens_history",
            "NOT year_before <=> year AS opens_year",
        )
    )
    return (
        with_sector(quarterly_activity, companies)
        .rollup("sector", "year", "quarter")
        .agg(
            F.expr(
                "array('quarter', 'year', 'sector', 'total')[bit_count(grouping_id())] AS level"
            ),
            F.sum("bars").alias("bar_count"),
            F.expr(
                "CASE grouping_id() WHEN 0 THEN count(*) WHEN 1 THEN count_if(opens_year) "
                "ELSE count_if(opens_history) END AS symbol_count"
            ),
            F.sum("shares").alias("total_volume"),
            F.sum("value").alias("traded_value"),
            F.expr("try_divide(sum(return_sum), sum(returns)) AS mean_return"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each trading day."""
    return find_top_movers(
        *read_tables(spark, data_dir, "stock_prices", "dim_metadata")
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols and 52-week highs and lows for each trading day."""
    return compute_market_breadth(read_table(spark, data_dir, "stock_prices"))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an equal-weighted index for each sector."""
    return compute_equal_weighted_index(
        *read_tables(spark, data_dir, "stock_prices", "dim_metadata")
    )


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns by six-month momentum quintile to measure momentum persistence."""
    return build_momentum_portfolios(read_table(spark, data_dir, "stock_prices"))


def sector_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bar count, symbol count, volume, traded value and mean return by sector, year and quarter."""
    return roll_up_trading_activity(
        *read_tables(spark, data_dir, "stock_prices", "dim_metadata")
    )
