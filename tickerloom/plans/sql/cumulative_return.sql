-- Return since the symbol's first stored bar. A later close never stands in for a faulty first one.
SELECT *, round(try_divide(close_price, first_close) - 1, 4) AS cumulative_return
FROM (
    SELECT symbol, date, close_price,
           first(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS first_close
    FROM {stock_prices}
)
