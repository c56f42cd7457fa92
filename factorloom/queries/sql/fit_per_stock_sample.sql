-- uses: close_returns, daily_factors
WITH observations (g, y, x1, x2, x3) AS (
    SELECT symbol, ret, mkt_rf, smb, hml
    FROM close_returns LEFT JOIN daily_factors USING (trade_date)
)
SELECT g AS symbol, * EXCLUDE (g) FROM @least_squares
