-- Every symbol on every date of its sector's calendar.
-- uses: daily_closes
SELECT symbol, sector, trade_date, close_price
FROM (SELECT DISTINCT sector, symbol FROM daily_closes)
JOIN (SELECT DISTINCT sector, trade_date FROM daily_closes) USING (sector)
LEFT JOIN daily_closes USING (sector, symbol, trade_date)
