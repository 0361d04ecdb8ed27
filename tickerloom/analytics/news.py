"""News analytics: sentiment, coverage and their relationship to returns and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import MAX_DAYS_TO_NEXT_BAR, explode_date_range
from tickerloom.functions.series import (
    symbol_date_window,
    co_moments,
    correlation,
    expanding_window,
)
from tickerloom.operators.articles import aggregate_daily_news, deduplicate_articles
from tickerloom.operators.joins import join_as_of
from tickerloom.operators.polarity import with_polarity
from tickerloom.operators.polarity_rules import with_rule_polarity
from tickerloom.operators.returns import with_returns, with_sector
from tickerloom.sources.modifiers import read_modifiers
from tickerloom.sources.tables import read_table, read_tables

LEAD_LAG_OFFSETS = (-1, 0, 1, 2)

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def deduplicate_headlines(news: DataFrame) -> DataFrame:
    """Return distinct headlines with their `row_count`, so duplicates are scored only once."""
    return news.groupBy("headline").agg(F.count("*").alias("row_count"))


def compute_sentiment_lead_lag(
    news: DataFrame, prices: DataFrame, min_pairs: int = 10
) -> DataFrame:
    """Compute each symbol's correlation between sentiment and returns at each lead/lag offset, measured in bars.

    Articles are deduplicated, and those from non-trading days roll forward to the next bar if it falls within
    `MAX_DAYS_TO_NEXT_BAR` days. Offsets with fewer than `min_pairs` pairs are dropped.
    """
    offset_returns = F.array(
        *[
            F.lead("daily_return", offset).over(symbol_date_window())
            for offset in LEAD_LAG_OFFSETS
        ]
    )
    bars = with_returns(prices).select(
        "symbol",
        "date",
        F.col("date").alias("bar_date"),
        offset_returns.alias("nearby"),
    )
    stack_args = ", ".join(
        f"{offset}, nearby[{index}]" for index, offset in enumerate(LEAD_LAG_OFFSETS)
    )
    return (
        join_as_of(aggregate_daily_news(deduplicate_articles(news)), bars, forward=True)
        .where(f"datediff(bar_date, date) <= {MAX_DAYS_TO_NEXT_BAR}")
        .selectExpr(
            "*",
            f"stack({len(LEAD_LAG_OFFSETS)}, {stack_args}) AS (bars_ahead, paired_return)",
        )
        .where("paired_return IS NOT NULL")
        .groupBy("symbol", "bars_ahead", "bar_date")
        .agg(
            F.expr("sum(score_sum) / sum(articles) AS sentiment"),
            F.max("paired_return").alias("paired_return"),
        )
        .groupBy("symbol", "bars_ahead")
        .agg(
            F.count("*").alias("pair_count"), *co_moments("sentiment", "paired_return")
        )
        .where(f"pair_count >= {min_pairs}")
        .select(
            "symbol", "bars_ahead", "pair_count", correlation().alias("correlation")
        )
    )


def find_volume_spikes(
    prices: DataFrame, lookback_bars: int = 20, spike_factor: int = 3
) -> DataFrame:
    """Return bars with at least `spike_factor` times the mean volume of the preceding `lookback_bars` bars.

    The rolling sum is a difference of cumulative decimal sums, which is exact and cannot overflow.
    """
    cumulative_volume = F.sum(F.col("volume").cast("decimal(20)")).over(
        expanding_window()
    )
    return (
        prices.where("volume >= 0")
        .withColumn("total_before", cumulative_volume - F.col("volume"))
        .withColumn(
            "recent",
            F.col("total_before")
            - F.lag("total_before", lookback_bars).over(symbol_date_window()),
        )
        .where(
            f"recent > 0 AND CAST(volume AS decimal(20)) * {lookback_bars} >= recent * {spike_factor}"
        )
        .selectExpr(
            "symbol",
            "date",
            "volume",
            f"double(recent) / {lookback_bars} AS usual_volume",
        )
    )


def with_recent_news(events: DataFrame, news: DataFrame, days_before: int) -> DataFrame:
    """Add the `article_count` and `mean_sentiment` of the symbol's stories from `date - days_before` through `date`."""
    daily_news = aggregate_daily_news(deduplicate_articles(news)).withColumnRenamed(
        "date", "news_date"
    )
    return (
        events.withColumn(
            "news_date", F.expr(explode_date_range("date", before=days_before))
        )
        .join(daily_news, ["symbol", "news_date"], "left")
        .groupBy(*events.columns)
        .agg(
            F.expr("coalesce(sum(articles), 0) AS article_count"),
            F.expr("sum(score_sum) / sum(articles) AS mean_sentiment"),
        )
    )


def estimate_trailing_coverage(
    news: DataFrame, companies: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count rows and estimate distinct stories and sources over the trailing `window_days`, per sector and news date.

    Each day is aggregated into two fixed-size HyperLogLog sketches. Only the sketches are shuffled and merged across
    days, never the URLs.
    """
    hashed_news = news.selectExpr(
        "symbol",
        "date",
        "xxhash64(url) AS story",
        "IF(source IS NULL, NULL, xxhash64(source)) AS outlet",
    )
    trailing_window = (
        f"OVER (PARTITION BY sector ORDER BY day RANGE {window_days - 1} PRECEDING)"
    )
    return (
        with_sector(hashed_news, companies)
        .groupBy("sector", "date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("story", SKETCH_PRECISION).alias("stories"),
            F.hll_sketch_agg("outlet", SKETCH_PRECISION).alias("sources"),
        )
        .withColumn("day", F.unix_date("date"))
        .selectExpr(
            "sector",
            "date",
            f"sum(row_count) {trailing_window} AS row_count",
            f"hll_sketch_estimate(hll_union_agg(stories) {trailing_window}) AS stories",
            f"hll_sketch_estimate(hll_union_agg(sources) {trailing_window}) AS sources",
        )
    )


def find_dominant_symbols(news: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the symbols that account for at least `min_share` of a month's rows.

    Counts are partially aggregated before the shuffle, so exact counts cost little more than a sketch would.
    The monthly totals have one row per month and are broadcast.
    """
    symbol_counts = news.groupBy(
        F.trunc("date", "month").alias("month_start"), "symbol"
    ).agg(F.count("*").alias("estimated_rows"))
    monthly_totals = symbol_counts.groupBy("month_start").agg(
        F.sum("estimated_rows").alias("month_rows")
    )
    return (
        symbol_counts.join(F.broadcast(monthly_totals), "month_start")
        .where(f"estimated_rows >= {min_share} * month_rows")
        .select("month_start", "symbol", "month_rows", "estimated_rows")
    )


def headline_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each distinct headline with the sentiment lexicon."""
    news, lexicon = read_tables(spark, data_dir, "news_sentiment", "sentiment_lexicon")
    return with_polarity(deduplicate_headlines(news), lexicon)


def headline_polarity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct headline with rules for negation, intensifiers, capitalisation, contrast and punctuation."""
    news, lexicon = read_tables(spark, data_dir, "news_sentiment", "sentiment_lexicon")
    return with_rule_polarity(
        deduplicate_headlines(news), lexicon, read_modifiers(spark, data_dir)
    )


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations between each symbol's news sentiment and its returns."""
    return compute_sentiment_lead_lag(
        *read_tables(spark, data_dir, "news_sentiment", "stock_prices")
    )


def volume_spike_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume spikes with news metrics for the spike date and the preceding three days."""
    prices, news = read_tables(spark, data_dir, "stock_prices", "news_sentiment")
    return with_recent_news(find_volume_spikes(prices), news, days_before=3)


def approx_distinct_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct story and source counts per sector over a trailing 30-day window."""
    return estimate_trailing_coverage(
        *read_tables(spark, data_dir, "news_sentiment", "dim_metadata")
    )


def approx_top_news_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent symbols (heavy hitters) in each month's news."""
    return find_dominant_symbols(read_table(spark, data_dir, "news_sentiment"))
