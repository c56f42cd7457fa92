-- uses: filled_sample
WITH observations (g, y, x1, x2, x3) AS (
    SELECT symbol, ret, mkt_rf, smb, hml
    FROM filled_sample
    WHERE kind = 'stock' AND date_no <= 4 * n_dates // 5
), tested AS (
    SELECT symbol, n_obs, ret - mean_return AS naive,
           ret - alpha - beta_market * mkt_rf - beta_smb * smb - beta_hml * hml AS miss
    FROM @least_squares
    JOIN (SELECT g, avg(y) AS mean_return FROM observations GROUP BY g) USING (g)
    JOIN filled_sample ON g = symbol
    WHERE kind = 'stock' AND date_no > 4 * n_dates // 5 AND alpha IS NOT NULL
)
SELECT symbol, n_obs AS n_train, count(*) AS n_test, avg(miss) AS mean_error,
       sqrt(avg(miss * miss)) AS rmse, sqrt(avg(naive * naive)) AS rmse_baseline,
       CASE WHEN rmse_baseline >= 1e-12 THEN 1 - (rmse / rmse_baseline) ** 2 END AS skill
FROM tested
GROUP BY symbol, n_obs
