-- uses: regression_sample, fit_factor_model
WITH simple AS (
    SELECT kind, symbol, regr_intercept(ret, mkt_rf) AS alpha, regr_slope(ret, mkt_rf) AS beta,
           CASE WHEN min(ret) < max(ret) THEN regr_r2(ret, mkt_rf) END AS rsquared_market
    FROM regression_sample
    GROUP BY kind, symbol
    HAVING min(mkt_rf) < max(mkt_rf)
)
SELECT kind, symbol, simple.alpha, beta, rsquared_market, rsquared AS rsquared_full,
       CASE WHEN n_obs > 4 AND 1 - rsquared >= 1e-12
            THEN (rsquared - rsquared_market) / 2 / ((1 - rsquared) / (n_obs - 4)) END AS f_value
FROM fit_factor_model LEFT JOIN simple USING (kind, symbol)
