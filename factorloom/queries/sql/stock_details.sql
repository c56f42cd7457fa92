-- uses: daily_closes
SELECT 'stock' AS kind, symbol, sector, arg_max(close_price, trade_date) AS current_price
FROM daily_closes
GROUP BY symbol, sector
