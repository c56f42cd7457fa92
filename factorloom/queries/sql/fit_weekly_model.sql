-- uses: price_panel, risk_free_rates
WITH week_ends AS (
    SELECT kind, symbol, date_trunc('week', trade_date) AS monday,
           last_value(close_price IGNORE NULLS) OVER (
               PARTITION BY kind, symbol ORDER BY trade_date) AS price
    FROM price_panel
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY monday)
), weekly AS MATERIALIZED (
    SELECT kind, symbol, monday AS trade_date,
           price / lag(price) OVER (PARTITION BY kind, symbol ORDER BY monday) - 1 AS ret
    FROM week_ends
), legs AS (
    SELECT * FROM weekly WHERE kind IN ('market', 'portfolio')
), rates AS (
    SELECT date_trunc('week', rate_date) AS trade_date,
           pow(1 + arg_max(annual_rate, rate_date), 7 / 360) - 1 AS rf
    FROM risk_free_rates
    WHERE annual_rate IS NOT NULL
    GROUP BY 1
), observations (g, y, x1, x2, x3) AS (
    SELECT symbol, ret, market - rf, smb, hml
    FROM weekly JOIN @size_and_value_spreads USING (trade_date) LEFT JOIN rates USING (trade_date)
    WHERE kind = 'stock'
)
SELECT g AS symbol, * EXCLUDE (g) FROM @least_squares
