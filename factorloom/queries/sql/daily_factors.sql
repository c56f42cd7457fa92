-- uses: panel_returns, risk_free_rates
WITH legs AS (SELECT * FROM panel_returns WHERE kind IN ('market', 'portfolio'))
SELECT trade_date, rf, market - rf AS mkt_rf, smb, hml
FROM @size_and_value_spreads
FULL JOIN (SELECT rate_date AS trade_date, rf FROM risk_free_rates) USING (trade_date)
