-- uses: regression_sample, fit_factor_model
WITH observations (g, y, x1, x2, x3) AS (
    SELECT trade_date, ret, beta_market, beta_smb, beta_hml
    FROM regression_sample JOIN fit_factor_model USING (kind, symbol)
    WHERE kind = 'stock'
), rewards AS (
    SELECT unnest(['intercept', 'market', 'smb', 'hml']) AS term,
           unnest([alpha, beta_market, beta_smb, beta_hml]) AS reward
    FROM @least_squares
    WHERE alpha IS NOT NULL
)
SELECT term, count(*) AS n_dates, avg(reward) AS premium,
       stddev_samp(reward) / sqrt(count(*)) AS std_error,
       CASE WHEN std_error >= 1e-12 THEN premium / std_error END AS t_value
FROM rewards
GROUP BY term
