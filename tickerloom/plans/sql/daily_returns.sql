-- Simple return since the previous bar; null if that close is missing or zero.
SELECT *, round(try_divide(close_price, prev_close) - 1, 4) AS daily_return
FROM (
    SELECT symbol, date, close_price, lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
    FROM {stock_prices}
)
