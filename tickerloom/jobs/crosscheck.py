"""DuckDB reference queries that compute the jobs' expected output from the input tables, for use in tests."""

from tickerloom.plans import crosscheck as plans
from tickerloom.quality.crosscheck import QUALITY_SUITE_SQL
from tickerloom.sources.crosscheck import (
    FILE_BARS_SQL,
    FILE_COMPANIES_SQL,
    FILE_FACTS_SQL,
    FILE_OBSERVATIONS_SQL,
    IS_SNAPSHOT_SQL,
    LAST_LINES_SQL,
    QUOTE_FILES_SQL,
    USABLE_ARTICLES_SQL,
    qualify_latest,
)


def _insert_sql(batch_sql: str) -> str:
    return f"""
        SELECT *, false AS is_new FROM stock_prices
        UNION ALL BY NAME SELECT *, true AS is_new FROM ({batch_sql}) ANTI JOIN stock_prices USING (symbol, date)"""


def _upsert_sql(table: str, key: str, batch_sql: str) -> str:
    return f"""
        WITH batch AS MATERIALIZED ({batch_sql})
        SELECT *, 'kept' AS action FROM {table} ANTI JOIN batch USING ({key})
        UNION ALL BY NAME SELECT *, 'replaced' AS action FROM batch SEMI JOIN {table} USING ({key})
        UNION ALL BY NAME SELECT *, 'inserted' AS action FROM batch ANTI JOIN {table} USING ({key})"""


def _incremental_bars_sql(bars_sql: str) -> str:
    return f"FROM ({bars_sql}) b WHERE NOT EXISTS (FROM stock_prices s WHERE s.symbol = b.symbol AND s.date >= b.date)"


def _override_tables_sql(statement: str, **overrides: str) -> str:
    """Wrap `statement` in CTEs that replace the named input tables with the results of the given queries."""
    loaded_ctes = ", ".join(
        f"loaded_{name} AS MATERIALIZED ({query})" for name, query in overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM loaded_{name})" for name in overrides)
    return f"WITH {loaded_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({statement}))"


_NEWEST_COMPANY_FILES = f"FROM quote_files WHERE ends_with(path, '_metadata.json') {qualify_latest('symbol')}"


def _selected_bars_sql(order_by: str) -> str:
    return f"""
        SELECT * EXCLUDE (file_id, fetched_at) FROM ({FILE_BARS_SQL})
        WHERE file_id IN (SELECT file_id FROM quote_files WHERE {IS_SNAPSHOT_SQL}
                          QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {order_by}, file_id DESC) = 1)
          AND symbol IN (SELECT symbol FROM ({_NEWEST_COMPANY_FILES})
                         SEMI JOIN ({FILE_COMPANIES_SQL}) USING (file_id))"""


def _company_upsert_sql(files_sql: str) -> str:
    batch_sql = f"""SELECT symbol, company_name, sector FROM ({FILE_COMPANIES_SQL}) SEMI JOIN ({files_sql}) USING (file_id)
                {qualify_latest("symbol")}"""
    return _upsert_sql("dim_metadata", "symbol", batch_sql)


_DAILY_BARS = _incremental_bars_sql(_selected_bars_sql("fetched_at DESC"))
DAILY_PRICE_LOAD_SQL = _insert_sql(_DAILY_BARS)
PRICE_REPROCESS_SQL = _insert_sql(_selected_bars_sql("path DESC, fetched_at DESC"))
COMPANY_DIMENSION_LOAD_SQL = _company_upsert_sql(_NEWEST_COMPANY_FILES)

FILINGS_LOAD_SQL = _upsert_sql(
    "fundamentals",
    "symbol, period_end_date, metric",
    f"""SELECT symbol, period_end_date, form_type, value, unit, filed_date,
               CASE concept WHEN 'Revenues' THEN 'revenue' WHEN 'NetIncomeLoss' THEN 'net_income'
                            WHEN 'EarningsPerShareDiluted' THEN 'eps_diluted' WHEN 'LongTermDebt' THEN 'long_term_debt'
                            WHEN 'Assets' THEN 'total_assets' END AS metric
        FROM ({FILE_FACTS_SQL}) WHERE file_id IN (SELECT file_id FROM filing_files {qualify_latest("symbol")})
        QUALIFY row_number() OVER (PARTITION BY symbol, period_end_date, concept
                                   ORDER BY filed_date DESC NULLS LAST, form_type, unit, value DESC) = 1""",
)

MACRO_LOAD_SQL = _upsert_sql(
    "macros",
    "series_id, date",
    f"""SELECT series_id, date, value FROM ({FILE_OBSERVATIONS_SQL})
        WHERE file_id IN (SELECT file_id FROM macro_files {qualify_latest("series_id")})""",
)


def headline_scores_sql(query: str) -> str:
    """Return SQL that computes the lexicon sentiment score of each distinct headline in `query`."""
    return f"""
        SELECT headline, count(weight)::INT AS matched_words,
               coalesce(round(sum(weight) / sqrt(sum(weight) ** 2 + 15), 4), 0) AS polarity
        FROM (SELECT headline, lower(unnest(list_append(regexp_extract_all(headline, '[A-Za-z]+'), NULL))) AS token
              FROM (SELECT DISTINCT headline FROM ({query})))
        LEFT JOIN sentiment_lexicon USING (token) GROUP BY headline"""


NEWS_LOAD_SQL = f"""
    WITH unseen AS MATERIALIZED (
        FROM ({USABLE_ARTICLES_SQL}) ANTI JOIN news_sentiment USING (symbol, url)
        QUALIFY row_number() OVER (PARTITION BY symbol, url ORDER BY fetched_at, file_id, place) = 1)
    SELECT symbol, date, headline, polarity AS sentiment_score, source, url
    FROM unseen JOIN ({headline_scores_sql("FROM unseen")}) USING (headline)"""

STAGED_PRICE_UPSERT_SQL = _upsert_sql("stock_prices", "symbol, date", LAST_LINES_SQL)
STAGED_PRICE_INSERT_SQL = _insert_sql(
    """
    SELECT * EXCLUDE (line_id, staged_at) FROM staging_stock_prices
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY staged_at, line_id) = 1"""
)

NEWS_BULK_LOAD_SQL = """
    SELECT symbol[:10] AS symbol, date, headline[:500] AS headline, sentiment_score, source[:500] AS source,
           url[:500] AS url,
           length(n.symbol) > 10 OR greatest(length(n.headline), length(n.source), length(n.url)) > 500 AS was_cut
    FROM news_sentiment n"""

CALENDAR_DIMENSION_SQL = f"""
    SELECT date, {plans.CALENDAR_SQL}
    FROM (SELECT date FROM stock_prices UNION SELECT date FROM staging_stock_prices)"""

LOAD_HIGH_WATER_SQL = """
    SELECT symbol, max_loaded_date, ((SELECT max(date) FROM stock_prices) - max_loaded_date)::INT AS days_behind,
           count(DISTINCT date) FILTER (max_loaded_date IS NULL OR date > max_loaded_date) AS new_days,
           count(DISTINCT date) FILTER (date <= max_loaded_date) AS skipped_days
    FROM (SELECT symbol, max(date) AS max_loaded_date FROM stock_prices GROUP BY symbol)
    FULL JOIN staging_stock_prices USING (symbol) GROUP BY symbol, max_loaded_date"""

CIK_LOOKUP_SQL = """
    SELECT symbol, printf('%010d', number) AS cik, number IS NOT NULL AS found
    FROM (SELECT symbol, (SELECT cik_str FROM ticker_registry WHERE upper(ticker) = upper(symbol) AND cik_str >= 0
                          ORDER BY entry_no LIMIT 1) AS number
          FROM dim_metadata)"""

PRICE_BARS_FLATTEN_SQL = (
    f"SELECT * EXCLUDE (fetched_at), {plans.CALENDAR_SQL} FROM ({FILE_BARS_SQL})"
)

PAYLOAD_SCREENING_SQL = f"""
    SELECT file_id, symbol, kind,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN refusal IS NOT NULL THEN refusal
                WHEN kind = 'stray' THEN 'ignored'
                WHEN kind = 'company' AND coalesce(doc ->> 'Symbol', '') = '' THEN 'missing_symbol'
                WHEN NOT well_formed THEN 'malformed'
                WHEN kind = 'prices' AND coalesce(len(json_keys(series)), 0) = 0 THEN 'empty'
                ELSE 'ok' END AS status
    FROM ({QUOTE_FILES_SQL})"""

DAILY_PERFORMANCE_INCREMENTAL_SQL = f"""
    SELECT *, NOT EXISTS (FROM stock_prices s WHERE s.symbol = mart.symbol AND s.date = mart.date) AS is_new
    FROM ({_override_tables_sql(plans.DAILY_STOCK_PERFORMANCE_SQL, stock_prices=_insert_sql(_incremental_bars_sql(LAST_LINES_SQL)))})
    mart"""

DAILY_PERFORMANCE_REPAIR_SQL = f"""
    SELECT mart.* FROM ({_override_tables_sql(plans.DAILY_STOCK_PERFORMANCE_SQL, stock_prices=STAGED_PRICE_UPSERT_SQL)}) mart
    JOIN (SELECT symbol, min(date) AS changed_on
          FROM ({LAST_LINES_SQL}) line LEFT JOIN stock_prices stored USING (symbol, date)
          WHERE stored.symbol IS NULL OR stored.close_price IS DISTINCT FROM line.close_price
          GROUP BY symbol) USING (symbol)
    WHERE date >= changed_on"""

WAREHOUSE_SETUP_SQL = "WITH dim_date AS (SELECT DISTINCT date FROM stock_prices) " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {column_count} AS column_count, count(*) AS row_count,
               count(DISTINCT ({key})) AS key_count, min({date}) AS first_date, max({date}) AS last_date FROM {table}"""
    for table, column_count, key, date in [
        ("stock_prices", 7, "symbol, date", "date"),
        ("dim_date", 7, "date", "date"),
        ("dim_metadata", 3, "symbol", "NULL::DATE"),
        ("fundamentals", 7, "symbol, period_end_date, metric", "period_end_date"),
        ("macros", 3, "series_id, date", "date"),
        ("news_sentiment", 6, "symbol, url", "date"),
    ]
)

_MODEL_DATES = {
    "stg_company_metadata": "NULL::DATE",
    "stg_fundamentals": "period_end_date",
    "mart_fundamental_metrics": "period_end_date",
}
WAREHOUSE_BUILD_SQL = plans.WITH_MODELS_SQL + " UNION ALL ".join(
    f"""SELECT '{model}' AS model,
               CASE WHEN starts_with('{model}', 'stg_') THEN 'view'
                    WHEN '{model}' = 'mart_daily_stock_performance' THEN 'incremental' ELSE 'table' END AS materialized,
               count(*) AS row_count, min({_MODEL_DATES.get(model, "date")}) AS first_date,
               max({_MODEL_DATES.get(model, "date")}) AS last_date
        FROM {model}""" for model in plans.MODEL_SQL
)

NIGHTLY_RUN_SQL = _override_tables_sql(
    f"""SELECT model, row_count, count(*)::INT AS check_count, count(*) FILTER (violations > 0)::INT AS failed_checks,
               sum(violations)::BIGINT AS violations
        FROM ({WAREHOUSE_BUILD_SQL}) JOIN ({QUALITY_SUITE_SQL}) USING (model) GROUP BY model, row_count""",
    stock_prices=DAILY_PRICE_LOAD_SQL,
    dim_metadata=_company_upsert_sql(
        f"FROM ({_NEWEST_COMPANY_FILES}) SEMI JOIN ({_DAILY_BARS}) USING (symbol)"
    ),
    fundamentals=FILINGS_LOAD_SQL,
    macros=MACRO_LOAD_SQL,
)

ANALYTICS_CSV_EXPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, 'symbol,date,{",".join(numeric_columns)}' AS header, count(*) AS row_count,
               {" + ".join(f"count(*) - count({column})" for column in numeric_columns)} AS null_values FROM ({query})"""
    for report, query, numeric_columns in [
        ("sma", plans.MOVING_AVERAGES_SQL, ["close_price", "sma5", "sma20"]),
        (
            "daily_returns",
            plans.DAILY_RETURNS_SQL,
            ["close_price", "prev_close", "daily_return"],
        ),
        ("volatility", plans.ROLLING_VOLATILITY_SQL, ["volatility"]),
        (
            "cumulative_return",
            plans.CUMULATIVE_RETURN_SQL,
            ["close_price", "first_close", "cumulative_return"],
        ),
    ]
)

_PROFILED_COLUMNS = {
    "int_stock_prices_enriched": "open_price high low close_price daily_return first_close",
    "mart_daily_stock_performance": "close_price daily_return sma_5 sma_20 volatility_21 cumulative_return",
    "mart_sector_volume_summary": "avg_daily_return",
    "mart_fundamental_metrics": "revenue net_income eps_diluted long_term_debt total_assets revenue_yoy_growth "
    "debt_to_assets",
    "mart_macro_stock_correlation": "daily_return close_price fed_funds_rate cpi yield_curve_spread unemployment_rate",
    "mart_sentiment_vs_returns": "avg_sentiment_score daily_return close_price next_day_return",
}
WAREHOUSE_REFRESH_SQL = _override_tables_sql(
    plans.WITH_MODELS_SQL
    + " UNION ALL ".join(
        f"""SELECT '{model}' AS model, sector,
                   date_trunc('month', {_MODEL_DATES.get(model, "date")})::DATE AS month_start,
                   '{column}' AS column_name, count(*) AS row_count, count({column}) AS value_count,
                   coalesce(sum(abs({column})), 0) AS absolute_sum
            FROM {model} GROUP BY ALL"""
        for model, columns in _PROFILED_COLUMNS.items()
        for column in columns.split()
    ),
    stock_prices=STAGED_PRICE_UPSERT_SQL,
    dim_metadata=COMPANY_DIMENSION_LOAD_SQL,
    fundamentals=FILINGS_LOAD_SQL,
    macros=MACRO_LOAD_SQL,
    news_sentiment=f"FROM news_sentiment UNION ALL FROM ({NEWS_LOAD_SQL})",
)

CONSTRAINED_BULK_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {group_key} AS subject, count(*) AS row_count,
               count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in required_columns.split())}) AS missing_rows,
               count(*) FILTER ({is_out_of_range}) AS overflow_rows, count(*) FILTER ({is_too_long}) AS long_rows,
               if(missing_rows + overflow_rows > 0, 0, row_count) AS loaded_rows
        FROM {table} GROUP BY {group_key}"""
    for table, group_key, required_columns, is_out_of_range, is_too_long in [
        (
            "stock_prices",
            "symbol",
            "symbol date",
            "greatest(abs(open_price), abs(high), abs(low), abs(close_price)) >= 1e8",
            "length(symbol) > 20",
        ),
        (
            "dim_metadata",
            "symbol",
            "symbol",
            "false",
            "length(symbol) > 20 OR length(company_name) > 255 OR length(sector) > 100",
        ),
        (
            "fundamentals",
            "symbol",
            "symbol period_end_date form_type metric",
            "abs(value) >= 1e16",
            "length(symbol) > 10 OR length(form_type) > 10 OR length(metric) > 50 OR length(unit) > 20",
        ),
        (
            "macros",
            "series_id",
            "series_id date value",
            "abs(value) >= 1e6",
            "length(series_id) > 20",
        ),
        (
            "news_sentiment",
            "symbol",
            "symbol date headline sentiment_score url",
            "abs(sentiment_score) >= 10",
            "length(symbol) > 10 OR greatest(length(headline), length(source), length(url)) > 500",
        ),
    ]
)
