"""Daily returns and related transformations shared by most analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.series import close_to_close_return
from tickerloom.functions.text import title_case
from tickerloom.operators.joins import join_calendar, join_skewed


def filter_valid_bars(prices: DataFrame) -> DataFrame:
    """Keep bars with a positive close. Null, zero and negative closes are data errors."""
    return prices.where("close_price > 0")


def with_returns(prices: DataFrame) -> DataFrame:
    """Keep valid bars and add the unrounded `daily_return` since the previous one; null for a symbol's first bar."""
    return filter_valid_bars(prices).withColumn("daily_return", close_to_close_return())


def compute_returns(prices: DataFrame) -> DataFrame:
    """Compute `daily_return` for valid bars and drop the rows where it is null."""
    return with_returns(prices).where("daily_return IS NOT NULL")


def filter_by_min_returns(returns: DataFrame, min_count: int) -> DataFrame:
    """Keep the rows of symbols that have at least `min_count` returns."""
    with_counts = returns.withColumn(
        "_count", F.count("*").over(Window.partitionBy("symbol"))
    )
    return with_counts.where(f"_count >= {min_count}").drop("_count")


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add `market_return`, the equal-weighted mean of the day's returns."""
    return join_calendar(
        returns,
        returns.groupBy("date").agg(F.avg("daily_return").alias("market_return")),
    )


def normalise_sectors(companies: DataFrame) -> DataFrame:
    """Return each company's `symbol` and its `sector` in title case."""
    return companies.select("symbol", title_case("sector").alias("sector"))


def with_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the normalised `sector`, null for unknown symbols.

    The companies table grows with the data, so there is no broadcast hint: Spark broadcasts it only while it is small.
    """
    return df.join(normalise_sectors(companies), "symbol", "left")


def high_water_marks(df: DataFrame) -> DataFrame:
    """Return each symbol's latest date as `mark`."""
    return df.groupBy("symbol").agg(F.max("date").alias("mark"))


def filter_after_high_water_marks(df: DataFrame, marks: DataFrame) -> DataFrame:
    """Keep rows dated after their symbol's high-water mark, and all rows of symbols without one."""
    return (
        join_skewed(df, marks, "symbol", "left")
        .where("mark IS NULL OR date > mark")
        .drop("mark")
    )
