-- uses: regression_sample, fit_factor_model
SELECT kind, symbol, trade_date, ret,
       alpha + beta_market * mkt_rf + beta_smb * smb + beta_hml * hml AS fitted,
       ret - fitted AS residual
FROM regression_sample JOIN fit_factor_model USING (kind, symbol)
