-- uses: stock_dates, screened_closes, market_composite, six_portfolios
WITH calendar AS (
    SELECT trade_date FROM stock_dates UNION SELECT trade_date FROM market_composite
), stocks AS MATERIALIZED (
    SELECT symbol, trade_date, close_price
    FROM (SELECT * FROM calendar, (SELECT DISTINCT symbol FROM screened_closes))
    LEFT JOIN screened_closes USING (symbol, trade_date)
)
SELECT 'stock' AS kind, * FROM stocks
UNION ALL
SELECT unnest(['index', 'index', 'index', 'market']), unnest(['NDX', 'NYA', 'XMI', 'market']),
       trade_date, unnest([ndx, nya, xmi, market])
FROM calendar LEFT JOIN market_composite USING (trade_date)
UNION ALL
SELECT 'portfolio', portfolio, trade_date,
       CASE WHEN count(close_price) = count(*) THEN sum(close_price) END
FROM stocks JOIN six_portfolios USING (symbol)
WHERE portfolio IS NOT NULL
GROUP BY portfolio, trade_date
