"""Fundamentals analytics: valuations, peer rankings, filing event studies and a stock screener."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.analytics.news import with_recent_news
from tickerloom.functions.dates import MAX_DAYS_TO_NEXT_BAR, explode_date_range
from tickerloom.functions.series import symbol_date_window
from tickerloom.operators.joins import join_as_of, join_null_safe
from tickerloom.operators.ranking import with_position
from tickerloom.operators.returns import (
    filter_valid_bars,
    compute_returns,
    normalise_sectors,
    with_market_return,
    with_sector,
)
from tickerloom.operators.rows import first_row_per_key, top_n_per_key
from tickerloom.plans.marts import pivot_metrics_by_period
from tickerloom.session import materialize
from tickerloom.sources.tables import read_tables

# Lookback range in days for the prior-year period, allowing for 52/53-week fiscal years and shifted period ends.
YEAR_AGO_DAYS = (350, 380)


def compute_valuations(prices: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Compute each valid bar's P/E and earnings yield from the annual EPS of the latest period filed before its date."""
    latest_eps = fundamentals.where(
        "metric = 'eps_diluted' AND form_type = '10-K' AND unit = 'USD/shares' "
        "AND value IS NOT NULL AND filed_date IS NOT NULL"
    ).selectExpr(
        "symbol",
        "date_add(filed_date, 1) AS date",
        "max(struct(period_end_date, filed_date, value AS eps_diluted)) "
        "OVER (PARTITION BY symbol ORDER BY filed_date) AS latest",
    )
    return join_as_of(
        filter_valid_bars(prices).select("symbol", "date", "close_price"), latest_eps
    ).selectExpr(
        "symbol",
        "date",
        "close_price",
        "latest.*",
        "CASE WHEN latest.eps_diluted > 0 THEN close_price / latest.eps_diluted END AS pe_ratio",
        "latest.eps_diluted / close_price AS earnings_yield",
    )


def compute_yoy_revenue_growth(fundamentals: DataFrame) -> DataFrame:
    """Compute year-over-year revenue `growth` between periods with the same form type and unit."""
    min_days, max_days = YEAR_AGO_DAYS
    prior_year_window = (
        "PARTITION BY symbol, form_type, unit ORDER BY unix_date(period_end_date) "
        f"RANGE BETWEEN {max_days} PRECEDING AND {min_days} PRECEDING"
    )
    return (
        fundamentals.where(
            "metric = 'revenue' AND value IS NOT NULL AND form_type IS NOT NULL AND unit IS NOT NULL"
        )
        .selectExpr("*", f"last(value) OVER ({prior_year_window}) AS base")
        .where("base > 0")
        .selectExpr(
            "symbol",
            "period_end_date",
            "form_type",
            "value AS revenue",
            "value / base - 1 AS growth",
        )
    )


def rank_growth_among_peers(fundamentals: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the exact rank and median of revenue growth within each sector, form type and calendar quarter."""
    peer_keys = ["sector", "form_type", "quarter"]
    growth = with_sector(compute_yoy_revenue_growth(fundamentals), companies)
    growth = materialize(
        growth.withColumn("quarter", F.trunc("period_end_date", "quarter"))
    )
    growth_counts = growth.groupBy(*peer_keys, "growth").agg(F.count("*").alias("tied"))
    growth_counts = with_position(growth_counts, peer_keys, ["growth"], weight="tied")
    medians = (
        growth_counts.where(
            "2 * rows_before <= group_rows AND 2 * (rows_before + tied) >= group_rows"
        )
        .groupBy(*peer_keys)
        .agg(F.avg("growth").alias("peer_median"))
    )
    return join_null_safe(
        join_null_safe(growth, growth_counts, [*peer_keys, "growth"]),
        medians,
        peer_keys,
    ).selectExpr(
        "symbol",
        "period_end_date",
        "form_type",
        "sector",
        "revenue",
        "growth",
        "group_rows AS peer_count",
        "group_rows - rows_before - tied + 1 AS growth_rank",
        "peer_median",
    )


def compute_filing_abnormal_returns(
    fundamentals: DataFrame, prices: DataFrame, bars_per_side: int = 5
) -> DataFrame:
    """Compute market-adjusted returns on each filing date and summed over `bars_per_side` bars before and after it.

    A filing on a date with no return rolls forward to the next date that has one. Each filing is exploded into a few
    candidate event dates to allow an equi-join on symbol and date.
    """
    abnormal_return = F.col("daily_return") - F.col("market_return")
    event_returns = with_market_return(compute_returns(prices)).select(
        "symbol",
        F.col("date").alias("event_date"),
        F.lag("date").over(symbol_date_window()).alias("date_before"),
        F.sum(abnormal_return)
        .over(symbol_date_window().rowsBetween(-bars_per_side, -1))
        .alias("abnormal_before"),
        abnormal_return.alias("abnormal_on"),
        F.sum(abnormal_return)
        .over(symbol_date_window().rowsBetween(1, bars_per_side))
        .alias("abnormal_after"),
        F.count("*")
        .over(symbol_date_window().rowsBetween(-bars_per_side, bars_per_side))
        .alias("observed"),
    )
    candidate_dates = F.expr(
        explode_date_range("filed_date", after=MAX_DAYS_TO_NEXT_BAR)
    )
    filings = (
        fundamentals.select("symbol", "filed_date")
        .distinct()
        .withColumn("event_date", candidate_dates)
    )
    return (
        event_returns.where(f"observed = {2 * bars_per_side + 1}")
        .join(filings, ["symbol", "event_date"])
        .where("filed_date > date_before")
        .select(
            "symbol",
            "filed_date",
            "event_date",
            "abnormal_before",
            "abnormal_on",
            "abnormal_after",
        )
    )


def build_company_snapshots(
    companies: DataFrame, prices: DataFrame, fundamentals: DataFrame, news: DataFrame
) -> DataFrame:
    """Build one row per company with its last close, 21-bar return, latest annual ratios and 30-day news metrics."""
    price_metrics = (
        top_n_per_key(filter_valid_bars(prices), ["symbol"], [F.desc("date")], 22)
        .groupBy("symbol")
        .agg(
            F.max("date").alias("date"),
            F.max_by("close_price", "date").alias("last_close"),
            F.expr(
                "max_by(close_price, date) / max(IF(place = 22, close_price, NULL)) - 1 AS return_21"
            ),
        )
    )
    annual_metrics = pivot_metrics_by_period(fundamentals.where("form_type = '10-K'"))
    ratios = first_row_per_key(
        annual_metrics, ["symbol"], [F.desc("period_end_date")]
    ).selectExpr(
        "symbol",
        "period_end_date",
        "try_divide(net_income, revenue) AS net_margin",
        "try_divide(long_term_debt, total_assets) AS debt_to_assets",
    )
    snapshots = (
        normalise_sectors(companies)
        .join(price_metrics, "symbol", "left")
        .join(ratios, "symbol", "left")
    )
    return with_recent_news(snapshots, news, days_before=29).withColumnRenamed(
        "date", "last_date"
    )


def point_in_time_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the P/E ratio and earnings yield for each bar, using only filings available at that date."""
    return compute_valuations(
        *read_tables(spark, data_dir, "stock_prices", "fundamentals")
    )


def revenue_growth_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank year-over-year revenue growth among sector peers."""
    return rank_growth_among_peers(
        *read_tables(spark, data_dir, "fundamentals", "dim_metadata")
    )


def filing_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an event study of each stock's abnormal returns before, on and after each filing date."""
    return compute_filing_abnormal_returns(
        *read_tables(spark, data_dir, "fundamentals", "stock_prices")
    )


def stock_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each company's prices, annual fundamentals and recent news."""
    tables = read_tables(
        spark,
        data_dir,
        "dim_metadata",
        "stock_prices",
        "fundamentals",
        "news_sentiment",
    )
    return build_company_snapshots(*tables)
