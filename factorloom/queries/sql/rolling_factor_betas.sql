-- uses: filled_sample
WITH observations (g, y, x1, x2, x3) AS (
    SELECT {'symbol': symbol, 'ends': unnest(range(date_no, date_no + 60))}, ret, mkt_rf, smb, hml
    FROM filled_sample
    WHERE kind = 'stock'
)
SELECT g.symbol, trade_date, alpha, beta_market, beta_smb, beta_hml, rsquared
FROM @least_squares JOIN (SELECT DISTINCT date_no, trade_date FROM filled_sample)
    ON g.ends = date_no
WHERE n_obs = 60
