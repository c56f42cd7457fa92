-- uses: daily_closes
SELECT DISTINCT trade_date FROM daily_closes
