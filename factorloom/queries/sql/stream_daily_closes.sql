-- uses: usable_records
SELECT symbol, trade_date, close_price, recorded_at,
       min(close_price) OVER one_day AS low_price, max(close_price) OVER one_day AS high_price
FROM usable_records
WINDOW one_day AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (one_day ORDER BY recorded_at DESC, close_price DESC) = 1
