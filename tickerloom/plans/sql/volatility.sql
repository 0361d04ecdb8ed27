-- Sample standard deviation of the unrounded returns of the last 21 bars, not annualised.
SELECT symbol, date,
       stddev_samp(try_divide(close_price, prev_close) - 1) OVER last_21 AS volatility
FROM (
    SELECT symbol, date, close_price, lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
    FROM {stock_prices}
)
WINDOW last_21 AS (PARTITION BY symbol ORDER BY date ROWS 20 PRECEDING)
