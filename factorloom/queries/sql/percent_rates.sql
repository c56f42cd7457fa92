-- The rates over the span of the returns, read as percentages.
-- uses: all_rates, panel_returns
SELECT rate_date, rf_from_percent AS rf
FROM all_rates
WHERE rate_date BETWEEN (SELECT min(trade_date) FROM panel_returns)
                    AND (SELECT max(trade_date) FROM panel_returns)
