"""DuckDB reference queries over the input tables, used by tests to verify the data quality checks."""

from tickerloom.plans.crosscheck import (
    CUMULATIVE_RETURN_SQL,
    NORMALISED_COMPANIES_SQL,
    WITH_MODELS_SQL,
)

INVALID_PRICE_BARS_SQL = """
    SELECT *, 'negative_price' AS rule FROM stock_prices WHERE open_price < 0 OR high < 0 OR low < 0 OR close_price < 0
    UNION ALL SELECT *, 'high_below_low' FROM stock_prices WHERE high < low
    UNION ALL SELECT *, 'negative_volume' FROM stock_prices WHERE volume < 0
    UNION ALL SELECT *, 'null_value' FROM stock_prices WHERE open_price + high + low + close_price + volume IS NULL"""

MISSING_CUMULATIVE_RETURNS_SQL = f"""
    SELECT symbol || '_' || date AS symbol_date, symbol, date, close_price, first_close
    FROM ({CUMULATIVE_RETURN_SQL}) WHERE close_price IS NOT NULL AND cumulative_return IS NULL"""

STALE_PRICE_RUNS_SQL = """
    SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bar_count, close_price,
           count(*) FILTER (volume > 0) AS traded_bars, max(date) = max(latest) AS is_open
    FROM (SELECT *, max(date) OVER (PARTITION BY symbol) AS latest,
                 row_number() OVER (PARTITION BY symbol ORDER BY date)
                 - row_number() OVER (PARTITION BY symbol, close_price ORDER BY date) AS run
          FROM stock_prices WHERE close_price > 0)
    GROUP BY symbol, close_price, run HAVING count(*) >= 5"""

REPEATED_NEWS_URLS_SQL = """
    SELECT url, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count, row_count - symbol_count AS surplus_rows
    FROM news_sentiment GROUP BY url HAVING row_count > 1"""

ORPHAN_SYMBOLS_SQL = """
    SELECT table_name, symbol, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
    FROM (SELECT 'stock_prices' AS table_name, symbol, date FROM stock_prices
          UNION ALL SELECT 'fundamentals', symbol, period_end_date FROM fundamentals
          UNION ALL SELECT 'news_sentiment', symbol, date FROM news_sentiment)
    WHERE symbol NOT IN (SELECT symbol FROM dim_metadata) GROUP BY ALL"""

UNACCEPTED_SECTORS_SQL = f"""
    SELECT symbol, sector FROM ({NORMALISED_COMPANIES_SQL})
    WHERE sector NOT IN ('Technology', 'Consumer Cyclical', 'Communication Services', 'Consumer Discretionary',
                         'Financials', 'Healthcare', 'Energy', 'Industrials', 'Materials', 'Real Estate',
                         'Utilities')"""

_NOT_NULL = {
    "stg_stock_prices": "symbol date open_price high low close_price volume loaded_at",
    "stg_company_metadata": "symbol company_name sector loaded_at",
    "stg_fundamentals": "symbol period_end_date metric loaded_at",
    "stg_macro_indicators": "series_id date value loaded_at",
    "stg_news_sentiment": "symbol date headline sentiment_score url loaded_at",
    "int_stock_prices_enriched": "symbol date company_name sector close_price first_close",
    "mart_daily_stock_performance": "symbol_date symbol date company_name sector close_price",
    "mart_sector_volume_summary": "sector date total_volume",
    "mart_fundamental_metrics": "symbol period_end_date",
    "mart_macro_stock_correlation": "symbol date sector daily_return close_price",
    "mart_sentiment_vs_returns": "symbol date avg_sentiment_score headline_count",
}
_UNIQUE = {
    "stg_company_metadata": "symbol",
    "stg_news_sentiment": "url",
    "mart_daily_stock_performance": "symbol_date",
}
_BARS_WITHOUT_COMPANY = "FROM stock_prices ANTI JOIN dim_metadata USING (symbol)"
_OFFENDERS = [
    *(
        (model, "not_null", column, f"FROM {model} WHERE {column} IS NULL")
        for model, columns in _NOT_NULL.items()
        for column in columns.split()
    ),
    *(
        (
            model,
            "unique",
            column,
            f"SELECT {column} FROM {model} GROUP BY 1 HAVING count(*) > 1",
        )
        for model, column in _UNIQUE.items()
    ),
    *(
        (
            "stg_stock_prices",
            rule,
            "*",
            f"FROM ({INVALID_PRICE_BARS_SQL}) WHERE rule = '{rule}'",
        )
        for rule in ("negative_price", "high_below_low", "negative_volume")
    ),
    ("stg_company_metadata", "accepted_values", "sector", UNACCEPTED_SECTORS_SQL),
    ("mart_daily_stock_performance", "relationships", "symbol", _BARS_WITHOUT_COMPANY),
    (
        "mart_daily_stock_performance",
        "missing_cumulative_return",
        "*",
        MISSING_CUMULATIVE_RETURNS_SQL,
    ),
]
QUALITY_SUITE_SQL = WITH_MODELS_SQL + " UNION ALL ".join(
    f"SELECT '{model}' AS model, '{rule}' AS rule, '{column}' AS column_name, count(*) AS violations FROM ({query})"
    for model, rule, column, query in _OFFENDERS
)
