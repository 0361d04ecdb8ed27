"""DuckDB batch reference queries that the tests use to verify the final output of each streaming job."""

from tickerloom.plans.crosscheck import NORMALISED_COMPANIES_SQL
from tickerloom.sources.crosscheck import (
    FILE_BARS_SQL,
    LAST_LINES_SQL,
    USABLE_ARTICLES_SQL,
    documents,
)

STREAM_PRICE_FILES_SQL = f"""
    SELECT * EXCLUDE (fetched_at) FROM (FROM stock_prices UNION ALL BY NAME FROM ({FILE_BARS_SQL}))
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST, file_id DESC) = 1"""

STREAM_LATE_BARS_SQL = """
    WITH lines AS (SELECT DISTINCT line_id, staged_at, symbol, date FROM staging_stock_prices)
    SELECT line_id, symbol, date, mark,
           CASE WHEN date <= mark THEN 'late'
                WHEN line_id > min(line_id) OVER (PARTITION BY symbol, date, staged_at) THEN 'duplicate'
                ELSE 'loaded' END AS status
    FROM (SELECT *, greatest((SELECT max(date) FROM stock_prices s WHERE s.symbol = l.symbol),
                             (SELECT max(date) FROM lines e WHERE e.symbol = l.symbol AND e.staged_at < l.staged_at))
                    AS mark
          FROM lines l)"""

STREAM_ROLLING_INDICATORS_SQL = f"""
    WITH lines AS ({LAST_LINES_SQL}),
    bars AS (
        SELECT *, close_price / nullif(lag(close_price) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS daily_return
        FROM (FROM lines UNION ALL BY NAME FROM stock_prices ANTI JOIN lines USING (symbol, date)))
    SELECT symbol, date, close_price, daily_return, avg(close_price) OVER (history ROWS 4 PRECEDING) AS sma_5,
           avg(close_price) OVER (history ROWS 19 PRECEDING) AS sma_20,
           stddev_samp(daily_return) OVER (history ROWS 20 PRECEDING) AS volatility_21
    FROM bars WINDOW history AS (PARTITION BY symbol ORDER BY date) QUALIFY lead(date) OVER history IS NULL"""

STREAM_SECTOR_VOLUME_SQL = f"""
    SELECT sector, date, count(*) AS symbol_count, sum(volume)::BIGINT AS total_volume
    FROM ({LAST_LINES_SQL}) LEFT JOIN ({NORMALISED_COMPANIES_SQL}) USING (symbol) GROUP BY ALL"""

STREAM_NEWS_SENTIMENT_SQL = """
    SELECT symbol, date - age::INT AS window_start, count(*) AS headline_count,
           count(*) FILTER (sentiment_score < 0) AS negative_count, avg(sentiment_score) AS mean_sentiment
    FROM (SELECT *, unnest(range(7)) AS age
          FROM (SELECT DISTINCT symbol, url, date, sentiment_score FROM news_sentiment))
    GROUP BY ALL"""

STREAM_NEWS_PRICE_JOIN_SQL = f"""
    SELECT a.symbol, url, a.date AS news_date, b.date AS trade_date, close_price, volume
    FROM ({USABLE_ARTICLES_SQL}) a
    LEFT JOIN ({LAST_LINES_SQL}) b ON a.symbol = b.symbol AND b.date - a.date BETWEEN 0 AND 4
    QUALIFY row_number() OVER (PARTITION BY a.symbol, url, a.date ORDER BY b.date) = 1"""

STREAM_FEED_HEALTH_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS file_count,
               coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, count(*) - count(doc) AS unreadable_files,
               count(refusal) AS error_replies
        FROM ({documents(table)}) GROUP BY hour_start"""
    for feed, table in [
        ("quotes", "quote_files"),
        ("filings", "filing_files"),
        ("macro", "macro_files"),
        ("news", "news_files"),
    ]
)
