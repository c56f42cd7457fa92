-- uses: price_panel
WITH filled AS (
    SELECT kind, symbol, trade_date,
           last_value(close_price IGNORE NULLS) OVER (
               PARTITION BY kind, symbol ORDER BY trade_date) AS filled_price
    FROM price_panel
)
SELECT *, filled_price / lag(filled_price) OVER series - 1 AS ret
FROM filled
WINDOW series AS (PARTITION BY kind, symbol ORDER BY trade_date)
QUALIFY row_number() OVER series > 1
