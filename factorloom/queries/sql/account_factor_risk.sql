-- uses: held_positions, stock_details, fit_factor_model, residual_diagnostics, factor_statistics
WITH weighted AS (
    SELECT *, held * current_price AS worth,
           worth / sum(held * current_price) OVER (PARTITION BY account_id) AS w
    FROM held_positions JOIN stock_details USING (symbol)
    JOIN fit_factor_model USING (kind, symbol) JOIN residual_diagnostics USING (kind, symbol)
), accounts AS MATERIALIZED (
    SELECT account_id, count(*) AS n_positions, sum(worth) AS market_value, sum(w * alpha) AS alpha,
           sum(w * beta_market) AS beta_market, sum(w * beta_smb) AS beta_smb,
           sum(w * beta_hml) AS beta_hml, sum((w * specific_volatility) ** 2) AS specific_variance
    FROM weighted
    GROUP BY account_id
), exposures AS (
    SELECT account_id, unnest(['mkt_rf', 'smb', 'hml']) AS factor,
           unnest([beta_market, beta_smb, beta_hml]) AS beta
    FROM accounts
), systematic AS (
    SELECT account_id, sum(a.beta * annual_covariance * b.beta) AS factor_variance
    FROM exposures AS a JOIN exposures AS b USING (account_id)
    JOIN factor_statistics ON factor_a = a.factor AND factor_b = b.factor
    GROUP BY account_id
)
SELECT * EXCLUDE (specific_variance), specific_variance,
       sqrt(factor_variance + specific_variance) AS volatility
FROM accounts JOIN systematic USING (account_id)
