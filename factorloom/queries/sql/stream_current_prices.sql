-- uses: daily_closes
SELECT symbol, trade_date AS price_date, close_price AS current_price,
       lag(trade_date) OVER in_time AS previous_date,
       lag(close_price) OVER in_time AS previous_price,
       close_price / lag(close_price) OVER in_time - 1 AS last_return
FROM daily_closes
WINDOW in_time AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY lead(trade_date) OVER in_time IS NULL
