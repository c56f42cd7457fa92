-- uses: filled_sample
SELECT kind, symbol, trade_date, ret, mkt_rf, smb, hml FROM filled_sample
