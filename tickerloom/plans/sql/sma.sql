-- Mean close of the last 5 and the last 20 bars. Shorter spans at the start are averaged as they are.
SELECT symbol, date, close_price,
       avg(close_price) OVER last_5 AS sma5,
       avg(close_price) OVER last_20 AS sma20
FROM {stock_prices}
WINDOW last_5 AS (PARTITION BY symbol ORDER BY date ROWS 4 PRECEDING),
       last_20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
