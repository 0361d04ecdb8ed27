"""DuckDB SQL reference implementations of the analyses, used by the tests to verify the Spark results.

These queries run naively over the input tables, using the all-pairs joins and whole-group windows the Spark plans avoid.
"""

from tickerloom.jobs.crosscheck import headline_scores_sql
from tickerloom.plans.crosscheck import NORMALISED_COMPANIES_SQL
from tickerloom.sources.crosscheck import (
    FILE_BARS_SQL,
    FILE_COMPANIES_SQL,
    FILE_FACTS_SQL,
    FILE_OBSERVATIONS_SQL,
    FILING_FILES_SQL,
    IS_SNAPSHOT_SQL,
    qualify_latest,
)

WITH_SERIES_SQL = f"""
    WITH companies AS ({NORMALISED_COMPANIES_SQL}),
    bars AS (
        SELECT *, row_number() OVER history AS bar, close_price / lag(close_price) OVER history - 1 AS daily_return
        FROM stock_prices LEFT JOIN companies USING (symbol) WHERE close_price > 0
        WINDOW history AS (PARTITION BY symbol ORDER BY date)),
    moves AS (SELECT *, avg(daily_return) OVER (PARTITION BY date) AS market FROM bars WHERE bar > 1),
    articles AS (
        FROM news_sentiment QUALIFY row_number() OVER (PARTITION BY symbol, url ORDER BY date, sentiment_score) = 1)"""

PERIOD_BARS_SQL = """
    SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start, arg_min(open_price, date) AS open_price,
           max(high) AS high, min(low) AS low, arg_max(close_price, date) AS close_price,
           sum(volume)::BIGINT AS volume, count(*) AS trading_days
    FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM stock_prices WHERE close_price > 0)
    GROUP BY ALL"""

SMA_CROSSOVERS_SQL = f"""{WITH_SERIES_SQL},
    states AS (
        SELECT *, avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS 4 PRECEDING) AS sma_5,
               avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING) AS sma_20,
               sma_5 - sma_20 > 1e-7 AS above
        FROM bars)
    SELECT s.symbol, s.date, if(s.above, 'up', 'down') AS direction, s.close_price, s.sma_5, s.sma_20,
           lead(s.close_price) OVER (PARTITION BY s.symbol ORDER BY s.date) / s.close_price - 1 AS return_to_next
    FROM states s JOIN states earlier ON earlier.symbol = s.symbol AND earlier.bar = s.bar - 1
    WHERE s.bar >= 21 AND s.above <> earlier.above"""

MAX_DRAWDOWN_SQL = f"""{WITH_SERIES_SQL},
    troughs AS (
        FROM (SELECT symbol, date, max(close_price) OVER (PARTITION BY symbol ORDER BY date) AS peak,
                     close_price / peak - 1 AS depth FROM bars)
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth, date) = 1)
    SELECT symbol, depth AS max_drawdown,
           (SELECT min(date) FROM bars b WHERE b.symbol = t.symbol AND depth < 0 AND close_price = peak) AS peak_date,
           if(depth < 0, date, NULL) AS trough_date,
           (SELECT min(date) FROM bars b
            WHERE b.symbol = t.symbol AND depth < 0 AND b.date > t.date AND close_price >= peak) AS recovery_date
    FROM troughs t"""

_WITH_DAYS = """
    WITH days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM stock_prices))"""

TRADING_GAPS_SQL = f"""{_WITH_DAYS},
    spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM stock_prices GROUP BY symbol),
    missed AS (
        SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY date) AS run
        FROM (FROM spans JOIN days ON date > first_date) ANTI JOIN stock_prices USING (symbol, date))
    SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days,
           bool_and(date > last_date) AS is_open
    FROM missed GROUP BY symbol, run"""

FILLED_PRICE_PANEL_SQL = f"""{_WITH_DAYS},
    good AS (FROM stock_prices JOIN days USING (date) WHERE close_price > 0),
    panel AS (
        FROM (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM good GROUP BY symbol)
        JOIN days ON date BETWEEN first_date AND last_date)
    SELECT p.symbol, p.date, close_price, g.date AS source_date, (p.n - g.n)::INT AS days_carried
    FROM panel p ASOF JOIN good g ON p.symbol = g.symbol AND p.date >= g.date"""

TOP_MOVERS_SQL = f"""{WITH_SERIES_SQL}
    SELECT date, if(daily_return > 0, 'gainer', 'loser') AS side,
           row_number() OVER (PARTITION BY date, daily_return > 0 ORDER BY abs(daily_return) DESC, symbol)::INT
               AS place,
           symbol, company_name, close_price, daily_return
    FROM moves WHERE daily_return <> 0 QUALIFY place <= 10"""

MARKET_BREADTH_SQL = f"""{WITH_SERIES_SQL}
    SELECT date, count(*) FILTER (daily_return > 0) AS advancers, count(*) FILTER (daily_return < 0) AS decliners,
           count(*) FILTER (daily_return = 0) AS unchanged, count(*) FILTER (close_price > highest) AS new_highs,
           count(*) FILTER (close_price < lowest) AS new_lows,
           sum(advancers - decliners) OVER (ORDER BY date)::BIGINT AS advance_decline_line
    FROM (SELECT *, max(close_price) OVER weeks AS highest, min(close_price) OVER weeks AS lowest FROM bars
          WINDOW weeks AS (PARTITION BY symbol ORDER BY date
                           RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
    GROUP BY date"""

SECTOR_INDEX_SQL = f"""{WITH_SERIES_SQL}
    SELECT sector, date, count(*) AS members, avg(daily_return) AS mean_return,
           100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY date) AS index_level
    FROM moves GROUP BY sector, date"""

MOMENTUM_QUINTILES_SQL = """
    WITH closes AS (
        SELECT symbol, date_trunc('month', date)::DATE AS month_start, arg_max(close_price, date) AS price
        FROM stock_prices WHERE close_price > 0 GROUP BY ALL),
    qualified AS (
        SELECT m.symbol, m.month_start, m1.price / m7.price - 1 AS momentum, m.price / m1.price - 1 AS outcome
        FROM closes m
        JOIN closes m1 ON m1.symbol = m.symbol AND m1.month_start = m.month_start - INTERVAL 1 MONTH
        JOIN closes m7 ON m7.symbol = m.symbol AND m7.month_start = m.month_start - INTERVAL 7 MONTH)
    SELECT month_start, (5 * i // n + 1)::INT AS quintile, count(*) AS members, avg(momentum) AS mean_momentum,
           avg(outcome) AS mean_return
    FROM (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY momentum, symbol) - 1 AS i,
                 count(*) OVER (PARTITION BY month_start) AS n FROM qualified)
    GROUP BY ALL"""

SECTOR_CALENDAR_ROLLUP_SQL = f"""{WITH_SERIES_SQL}
    SELECT CASE grouping(sector, year, quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' WHEN 3 THEN 'sector'
                ELSE 'total' END AS level,
           sector, year, quarter, count(*) AS bar_count, count(DISTINCT symbol) AS symbol_count,
           coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS total_volume,
           coalesce(sum(close_price * volume) FILTER (volume > 0), 0) AS traded_value, avg(daily_return) AS mean_return
    FROM (SELECT *, year(date)::INT AS year, quarter(date)::INT AS quarter FROM bars)
    GROUP BY ROLLUP (sector, year, quarter) HAVING count(*) > 0"""

ROLLING_BETA_SQL = f"""{WITH_SERIES_SQL}
    SELECT symbol, date,
           CASE WHEN var_samp(market) OVER recent >= 1e-18
                THEN regr_slope(daily_return, market) OVER recent END AS beta,
           avg(daily_return) OVER recent - beta * avg(market) OVER recent AS alpha,
           CASE WHEN beta IS NOT NULL AND var_samp(daily_return) OVER recent >= 1e-18
                THEN corr(daily_return, market) OVER recent END AS correlation
    FROM moves WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING)
    QUALIFY count(*) OVER recent = 60"""

PEER_CORRELATIONS_SQL = f"""{WITH_SERIES_SQL}
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer)::INT AS place,
           peer, sector, common_days, correlation
    FROM (SELECT a.symbol, b.symbol AS peer, sector, count(*) AS common_days,
                 corr(a.daily_return, b.daily_return) AS correlation
          FROM moves a JOIN moves b USING (sector, date) WHERE a.symbol <> b.symbol AND sector <> '' GROUP BY ALL
          HAVING count(*) >= 60 AND least(var_samp(a.daily_return), var_samp(b.daily_return)) >= 1e-18)
    QUALIFY place <= 5"""

MACRO_ASOF_OVERLAY_SQL = "SELECT symbol, date, close_price, {} FROM stock_prices p".format(
    ", ".join(
        f"""(SELECT value FROM macros m WHERE series_id = '{series}' AND m.date <= p.date
             ORDER BY date DESC, value DESC LIMIT 1) AS {column}"""
        for series, column in [
            ("FEDFUNDS", "fed_funds_rate"),
            ("CPIAUCSL", "cpi"),
            ("T10Y2Y", "yield_curve_spread"),
            ("UNRATE", "unemployment_rate"),
        ]
    )
)

MACRO_MONTHLY_CHANGES_SQL = f"""
    WITH months AS MATERIALIZED (
        SELECT series_id, date_trunc('month', date)::DATE AS month_start, count(*) AS observations,
               avg(value) AS mean_value
        FROM (FROM ({FILE_OBSERVATIONS_SQL})
              QUALIFY rank() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, file_id DESC) = 1)
        GROUP BY ALL)
    SELECT m.*, m.mean_value - m1.mean_value AS month_change,
           CASE WHEN abs(m12.mean_value) > 1e-9 THEN m.mean_value / m12.mean_value - 1 END AS year_growth
    FROM months m
    LEFT JOIN months m1 ON m1.series_id = m.series_id AND m1.month_start = m.month_start - INTERVAL 1 MONTH
    LEFT JOIN months m12 ON m12.series_id = m.series_id AND m12.month_start = m.month_start - INTERVAL 1 YEAR"""

MACRO_RETURN_CORRELATION_SQL = f"""{WITH_SERIES_SQL},
    intervals AS (
        SELECT series_id, lag(date) OVER series AS since, date AS until, max(value) - lag(max(value)) OVER series AS x
        FROM macros WHERE series_id IN ('FEDFUNDS', 'CPIAUCSL', 'T10Y2Y', 'UNRATE') GROUP BY series_id, date
        WINDOW series AS (PARTITION BY series_id ORDER BY date))
    SELECT symbol, series_id, count(*) AS pair_count, if(var_samp(x) >= 1e-18, regr_slope(y, x), NULL) AS slope,
           if(least(var_samp(x), var_samp(y)) >= 1e-18, corr(y, x), NULL) AS correlation
    FROM (SELECT symbol, series_id, until, x, sum(daily_return) AS y
          FROM moves JOIN intervals ON date > since AND date <= until GROUP BY ALL)
    GROUP BY symbol, series_id HAVING count(*) >= 6"""

HEADLINE_POLARITY_SQL = f"""
    SELECT * FROM (SELECT headline, count(*) AS row_count FROM news_sentiment GROUP BY headline)
    JOIN ({headline_scores_sql("FROM news_sentiment")}) USING (headline)"""

SENTIMENT_RETURN_CORRELATION_SQL = f"""{WITH_SERIES_SQL},
    moods AS (
        SELECT a.symbol, bar, avg(sentiment_score) AS mood
        FROM articles a ASOF JOIN bars b ON a.symbol = b.symbol AND a.date <= b.date
        WHERE b.date - a.date <= 4 GROUP BY ALL)
    SELECT symbol, (r.bar - m.bar)::INT AS bars_ahead, count(*) AS pair_count,
           if(least(var_samp(mood), var_samp(daily_return)) >= 1e-18, corr(mood, daily_return), NULL) AS correlation
    FROM moods m JOIN moves r USING (symbol) WHERE r.bar - m.bar BETWEEN -1 AND 2 GROUP BY 1, 2 HAVING count(*) >= 10"""

VOLUME_SPIKE_NEWS_SQL = f"""{WITH_SERIES_SQL},
    spikes AS (
        SELECT symbol, date, volume, avg(volume) OVER earlier AS usual_volume FROM stock_prices WHERE volume >= 0
        WINDOW earlier AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER earlier = 20 AND usual_volume > 0
            AND 20 * volume::HUGEINT >= 3 * sum(volume) OVER earlier)
    SELECT s.*, count(url) AS article_count, avg(sentiment_score) AS mean_sentiment
    FROM spikes s LEFT JOIN articles a ON a.symbol = s.symbol AND s.date - a.date BETWEEN 0 AND 3 GROUP BY ALL"""

APPROX_TOP_NEWS_SYMBOLS_SQL = """
    SELECT month_start, symbol, sum(count(*)) OVER (PARTITION BY month_start)::BIGINT AS month_rows,
           count(*) AS estimated_rows
    FROM (SELECT date_trunc('month', date)::DATE AS month_start, symbol FROM news_sentiment)
    GROUP BY month_start, symbol QUALIFY 500 * estimated_rows >= month_rows"""

POINT_IN_TIME_VALUATION_SQL = """
    SELECT p.symbol, date, close_price, period_end_date, filed_date, value AS eps_diluted,
           if(value > 0, close_price / value, NULL) AS pe_ratio, value / close_price AS earnings_yield
    FROM stock_prices p
    LEFT JOIN (FROM fundamentals
               WHERE metric = 'eps_diluted' AND form_type = '10-K' AND unit = 'USD/shares' AND value IS NOT NULL) f
           ON f.symbol = p.symbol AND filed_date < date
    WHERE close_price > 0 QUALIFY row_number() OVER (PARTITION BY p.symbol, date ORDER BY period_end_date DESC) = 1"""

REVENUE_GROWTH_RANKS_SQL = f"""{WITH_SERIES_SQL},
    revenues AS (FROM fundamentals WHERE metric = 'revenue' AND value IS NOT NULL),
    grown AS (
        SELECT symbol, r.period_end_date, form_type, r.value AS revenue, r.value / base.value - 1 AS growth
        FROM revenues r JOIN revenues base USING (symbol, form_type, unit)
        WHERE r.period_end_date - base.period_end_date BETWEEN 350 AND 380
        QUALIFY row_number() OVER (PARTITION BY symbol, r.period_end_date ORDER BY base.period_end_date DESC) = 1
            AND base.value > 0)
    SELECT symbol, period_end_date, form_type, sector, revenue, growth, count(*) OVER peers AS peer_count,
           rank() OVER (peers ORDER BY growth DESC) AS growth_rank, median(growth) OVER peers AS peer_median
    FROM grown LEFT JOIN companies USING (symbol)
    WINDOW peers AS (PARTITION BY sector, form_type, year(period_end_date), quarter(period_end_date))"""

FILING_EVENT_RETURNS_SQL = f"""{WITH_SERIES_SQL},
    filings AS (
        SELECT symbol, filed_date, min(date) AS event_date, min(bar) AS event_bar
        FROM (SELECT DISTINCT symbol, filed_date FROM fundamentals) JOIN moves USING (symbol)
        WHERE date - filed_date BETWEEN 0 AND 4 GROUP BY ALL)
    SELECT symbol, filed_date, event_date,
           sum(daily_return - market) FILTER (bar < event_bar) AS abnormal_before,
           sum(daily_return - market) FILTER (bar = event_bar) AS abnormal_on,
           sum(daily_return - market) FILTER (bar > event_bar) AS abnormal_after
    FROM filings JOIN moves USING (symbol) WHERE abs(bar - event_bar) <= 5 GROUP BY ALL HAVING count(*) = 11"""

STOCK_SCREENER_SQL = f"""{WITH_SERIES_SQL},
    latest AS (
        SELECT symbol, date AS last_date, close_price AS last_close,
               close_price / lag(close_price, 21) OVER (PARTITION BY symbol ORDER BY date) - 1 AS return_21
        FROM bars QUALIFY date = max(date) OVER (PARTITION BY symbol)),
    yearly AS (
        SELECT symbol, period_end_date,
               max(value) FILTER (metric = 'net_income') / nullif(max(value) FILTER (metric = 'revenue'), 0)
                   AS net_margin,
               max(value) FILTER (metric = 'long_term_debt') / nullif(max(value) FILTER (metric = 'total_assets'), 0)
                   AS debt_to_assets
        FROM fundamentals WHERE form_type = '10-K' GROUP BY symbol, period_end_date
        QUALIFY period_end_date = max(period_end_date) OVER (PARTITION BY symbol))
    SELECT c.symbol, sector, last_date, last_close, return_21, period_end_date, net_margin, debt_to_assets,
           count(url) AS article_count, avg(sentiment_score) AS mean_sentiment
    FROM companies c LEFT JOIN latest USING (symbol) LEFT JOIN yearly USING (symbol)
    LEFT JOIN articles a ON a.symbol = c.symbol AND last_date - a.date BETWEEN 0 AND 29 GROUP BY ALL"""

CO_MENTIONED_SYMBOLS_SQL = """
    WITH mentions AS (
        SELECT *, count(*) OVER (PARTITION BY symbol) AS stories FROM (SELECT DISTINCT symbol, url FROM news_sentiment))
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_stories,
           count(*) / (max(a.stories + b.stories) - count(*)) AS jaccard
    FROM mentions a JOIN mentions b USING (url) WHERE a.symbol < b.symbol GROUP BY 1, 2 HAVING count(*) >= 3"""

LATEST_SNAPSHOTS_SQL = f"""
    SELECT feed, subject, max(path) FILTER (dated) AS path,
           first(file_id ORDER BY path DESC, fetched_at DESC, file_id DESC) FILTER (dated) AS file_id,
           count(DISTINCT path) FILTER (dated) AS snapshot_count
    FROM (SELECT *, {IS_SNAPSHOT_SQL} AS dated
          FROM (SELECT 'prices' AS feed, symbol AS subject, path, fetched_at, file_id FROM quote_files
                UNION ALL SELECT 'filings', symbol, path, fetched_at, file_id FROM filing_files
                UNION ALL SELECT 'macro', series_id, path, fetched_at, file_id FROM macro_files
                UNION ALL SELECT 'news', symbol, path, fetched_at, file_id FROM news_files))
    GROUP BY feed, subject"""

PRICE_RECONCILIATION_SQL = f"""
    WITH offered AS MATERIALIZED (
        FROM ({FILE_BARS_SQL}) QUALIFY rank() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, file_id DESC) = 1),
    spans AS (
        SELECT symbol, max(since) AS since, min(until) AS until
        FROM (SELECT symbol, min(date) AS since, max(date) AS until FROM offered GROUP BY symbol
              UNION ALL SELECT symbol, min(date), max(date) FROM stock_prices GROUP BY symbol)
        GROUP BY symbol HAVING count(*) = 2)
    SELECT symbol, date,
           CASE WHEN s.symbol IS NULL THEN 'missing_in_warehouse' WHEN f.symbol IS NULL THEN 'missing_in_file'
                ELSE 'differs' END AS status,
           s.close_price AS stored_close, s.volume AS stored_volume,
           f.close_price AS file_close, f.volume AS file_volume
    FROM stock_prices s FULL JOIN offered f USING (symbol, date) JOIN spans USING (symbol)
    WHERE date BETWEEN since AND until
      AND (abs(s.open_price - f.open_price) > 0.00005 OR abs(s.high - f.high) > 0.00005 OR abs(s.low - f.low) > 0.00005
           OR abs(s.close_price - f.close_price) > 0.00005 OR s.volume <> f.volume) IS NOT FALSE"""

PRICE_REVISIONS_SQL = f"""
    SELECT symbol, date, file_id, lag(file_id) OVER downloads AS previous_file_id,
           lag(close_price) OVER downloads AS old_close, close_price AS new_close,
           lag(volume) OVER downloads AS old_volume, volume AS new_volume
    FROM ({FILE_BARS_SQL}) WINDOW downloads AS (PARTITION BY symbol, date ORDER BY fetched_at, file_id)
    QUALIFY old_close <> new_close OR old_volume <> new_volume"""

FILING_RESTATEMENTS_SQL = f"""
    SELECT symbol, concept, unit, period_start, period_end_date, min(filed_date) AS first_filed,
           first(value ORDER BY filed_date, value DESC) AS first_value, max(filed_date) AS last_filed,
           first(value ORDER BY filed_date DESC, value DESC) AS last_value, count(DISTINCT filed_date) AS filing_days
    FROM ({FILE_FACTS_SQL})
    WHERE filed_date IS NOT NULL
      AND file_id IN (SELECT file_id FROM ({FILING_FILES_SQL}) WHERE well_formed {qualify_latest("symbol")})
    GROUP BY 1, 2, 3, 4, 5 HAVING first_value <> last_value"""


def _versions(source_sql: str, key: str, values: str) -> str:
    fetch_window = f"(PARTITION BY {key} ORDER BY fetched_at, file_id)"
    return f"""
        SELECT {key}, row_number() OVER {fetch_window}::INT AS version, {values}, fetched_at AS valid_from,
               lead(fetched_at) OVER {fetch_window} AS valid_to
        FROM (FROM ({source_sql}) QUALIFY [{values}] IS DISTINCT FROM lag([{values}]) OVER {fetch_window})"""


MACRO_VINTAGES_SQL = _versions(FILE_OBSERVATIONS_SQL, "series_id, date", "value")
COMPANY_HISTORY_SQL = _versions(FILE_COMPANIES_SQL, "symbol", "company_name, sector")

SENTIMENT_STRATEGY_BACKTEST_SQL = f"""{WITH_SERIES_SQL},
    signals AS (
        SELECT symbol, date, lead(daily_return) OVER (PARTITION BY symbol ORDER BY date) AS ahead,
               (SELECT avg(sentiment_score) FROM articles a
                WHERE a.symbol = bars.symbol AND bars.date - a.date BETWEEN 1 AND 7) AS signal
        FROM bars),
    centred AS (SELECT *, signal - avg(signal) OVER (PARTITION BY date) AS distance FROM signals),
    scaled AS (SELECT *, sum(abs(distance)) OVER (PARTITION BY date) AS spread FROM centred),
    book AS (
        SELECT date, symbol, signal, ahead, coalesce(if(spread >= 1e-9, distance / spread, 0), 0) AS weight
        FROM (SELECT DISTINCT date FROM bars) CROSS JOIN (SELECT DISTINCT symbol FROM bars)
        LEFT JOIN scaled USING (symbol, date))
    SELECT *, sum(net_return) OVER (ORDER BY date) AS cumulative_profit
    FROM (SELECT date, count(signal) AS signal_count, sum(weight * coalesce(ahead, 0)) AS gross_return,
                 sum(abs(change)) AS turnover, gross_return - 0.001 * turnover AS net_return
          FROM (SELECT *, weight - lag(weight, 1, 0) OVER (PARTITION BY symbol ORDER BY date) AS change FROM book)
          GROUP BY date)"""
