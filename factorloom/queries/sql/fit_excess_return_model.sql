-- uses: filled_sample
-- with: risk_free_rates = percent_rates
WITH observations (g, y, x1, x2, x3) AS (
    SELECT symbol, ret - rf, mkt_rf, smb, hml
    FROM filled_sample
    WHERE kind = 'stock' AND symbol NOT IN ('QQQ', 'ONEQ', 'DIA')
)
SELECT g AS symbol, * EXCLUDE (g) FROM @least_squares
