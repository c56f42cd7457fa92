-- uses: regression_sample, fit_factor_model
WITH months AS (
    SELECT kind, symbol, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_days,
           sum(ret) AS total_return, sum(mkt_rf) AS mkt_rf, sum(smb) AS smb, sum(hml) AS hml
    FROM regression_sample
    GROUP BY ALL
)
SELECT kind, symbol, month_start, n_days, total_return,
       alpha * n_days AS from_alpha, beta_market * mkt_rf AS from_market,
       beta_smb * smb AS from_smb, beta_hml * hml AS from_hml,
       total_return - from_alpha - from_market - from_smb - from_hml AS unexplained
FROM months JOIN fit_factor_model USING (kind, symbol)
WHERE alpha IS NOT NULL
