"""Reference implementations of the models and reports in DuckDB SQL over the input tables, for comparison in tests."""

CALENDAR_SQL = """
    day(date)::INT AS day, month(date)::INT AS month, year(date)::INT AS year, quarter(date)::INT AS quarter,
    (isodow(date) - 1)::INT AS day_of_week, week(date)::INT AS week_of_year"""

NORMALISED_COMPANIES_SQL = r"""
    SELECT symbol, company_name,
           array_to_string(list_transform(string_split(lower(sector), ''), lambda letter, i:
               CASE WHEN i > 1 AND regexp_matches(lower(sector)[i - 1], '[\p{L}\p{Nd}]') THEN letter
                    ELSE upper(letter) END), '') AS sector
    FROM dim_metadata"""

DAILY_RETURNS_SQL = """
    SELECT symbol, date, close_price, lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
           round(close_price / nullif(prev_close, 0) - 1, 4) AS daily_return
    FROM stock_prices"""

MOVING_AVERAGES_SQL = """
    SELECT symbol, date, close_price,
           avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS 4 PRECEDING) AS sma5,
           avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING) AS sma20
    FROM stock_prices"""

ROLLING_VOLATILITY_SQL = f"""
    SELECT symbol, date, stddev_samp(close_price / nullif(prev_close, 0) - 1)
                         OVER (PARTITION BY symbol ORDER BY date ROWS 20 PRECEDING) AS volatility
    FROM ({DAILY_RETURNS_SQL})"""

CUMULATIVE_RETURN_SQL = """
    SELECT symbol, date, close_price, first_value(close_price) OVER (PARTITION BY symbol ORDER BY date) AS first_close,
           round(close_price / nullif(first_close, 0) - 1, 4) AS cumulative_return
    FROM stock_prices"""

STOCK_PRICES_ENRICHED_SQL = f"""
    SELECT p.*, company_name, sector, {CALENDAR_SQL},
           round(close_price / nullif(lag(close_price) OVER history, 0) - 1, 6) AS daily_return,
           first_value(close_price) OVER history AS first_close
    FROM stock_prices p LEFT JOIN ({NORMALISED_COMPANIES_SQL}) USING (symbol)
    WINDOW history AS (PARTITION BY symbol ORDER BY date)"""

DAILY_STOCK_PERFORMANCE_SQL = f"""
    SELECT symbol || '_' || date AS symbol_date, symbol, date, company_name, sector, close_price, daily_return,
           avg(close_price) OVER (history ROWS 4 PRECEDING) AS sma_5,
           avg(close_price) OVER (history ROWS 19 PRECEDING) AS sma_20,
           stddev_samp(daily_return) OVER (history ROWS 20 PRECEDING) AS volatility_21,
           round(close_price / nullif(first_close, 0) - 1, 6) AS cumulative_return
    FROM ({STOCK_PRICES_ENRICHED_SQL})
    WINDOW history AS (PARTITION BY symbol ORDER BY date)"""

SECTOR_VOLUME_SUMMARY_SQL = f"""
    SELECT sector, date, sum(volume)::BIGINT AS total_volume, avg(daily_return) AS avg_daily_return
    FROM ({STOCK_PRICES_ENRICHED_SQL}) GROUP BY ALL"""

FUNDAMENTAL_METRICS_SQL = """
    SELECT periods.*, company_name, sector,
           round(revenue / nullif(lag(revenue) OVER (PARTITION BY symbol, form_type ORDER BY period_end_date), 0) - 1,
                 4) AS revenue_yoy_growth,
           round(long_term_debt / nullif(total_assets, 0), 4) AS debt_to_assets
    FROM (SELECT symbol, period_end_date, form_type,
                 max(value) FILTER (metric = 'revenue') AS revenue,
                 max(value) FILTER (metric = 'net_income') AS net_income,
                 max(value) FILTER (metric = 'eps_diluted') AS eps_diluted,
                 max(value) FILTER (metric = 'long_term_debt') AS long_term_debt,
                 max(value) FILTER (metric = 'total_assets') AS total_assets
          FROM fundamentals GROUP BY ALL) periods
    LEFT JOIN dim_metadata USING (symbol)"""

MACRO_STOCK_OVERLAY_SQL = f"""
    SELECT symbol, date, sector, daily_return, close_price,
           (SELECT max(value) FROM macros m WHERE m.date = p.date AND series_id = 'FEDFUNDS') AS fed_funds_rate,
           (SELECT max(value) FROM macros m WHERE m.date = p.date AND series_id = 'CPIAUCSL') AS cpi,
           (SELECT max(value) FROM macros m WHERE m.date = p.date AND series_id = 'T10Y2Y') AS yield_curve_spread,
           (SELECT max(value) FROM macros m WHERE m.date = p.date AND series_id = 'UNRATE') AS unemployment_rate
    FROM ({STOCK_PRICES_ENRICHED_SQL}) p"""

SENTIMENT_VS_RETURNS_SQL = f"""
    SELECT *
    FROM (SELECT symbol, date, avg(sentiment_score) AS avg_sentiment_score, count(*) AS headline_count
          FROM news_sentiment GROUP BY ALL)
    LEFT JOIN (SELECT symbol, date, sector, daily_return, close_price,
                      lead(daily_return) OVER (PARTITION BY symbol ORDER BY date) AS next_day_return
               FROM ({STOCK_PRICES_ENRICHED_SQL})) USING (symbol, date)"""

MODEL_SQL = {
    "stg_stock_prices": "SELECT *, now() AS loaded_at FROM stock_prices",
    "stg_company_metadata": f"SELECT *, now() AS loaded_at FROM ({NORMALISED_COMPANIES_SQL})",
    "stg_fundamentals": "SELECT *, now() AS loaded_at FROM fundamentals",
    "stg_macro_indicators": "SELECT *, now() AS loaded_at FROM macros",
    "stg_news_sentiment": "SELECT *, now() AS loaded_at FROM news_sentiment",
    "int_stock_prices_enriched": STOCK_PRICES_ENRICHED_SQL,
    "mart_daily_stock_performance": DAILY_STOCK_PERFORMANCE_SQL,
    "mart_sector_volume_summary": SECTOR_VOLUME_SUMMARY_SQL,
    "mart_fundamental_metrics": FUNDAMENTAL_METRICS_SQL,
    "mart_macro_stock_correlation": MACRO_STOCK_OVERLAY_SQL,
    "mart_sentiment_vs_returns": SENTIMENT_VS_RETURNS_SQL,
}
WITH_MODELS_SQL = "WITH " + ", ".join(
    f"{name} AS ({statement})" for name, statement in MODEL_SQL.items()
)
