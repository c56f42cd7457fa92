-- uses: price_panel, six_portfolios
WITH levels AS (
    SELECT portfolio, trade_date,
           if(count(close_price) = count(*), sum(close_price * shares_outstanding), NULL) AS worth
    FROM price_panel JOIN six_portfolios USING (symbol)
    WHERE kind = 'stock'
    GROUP BY ALL
), filled AS (
    SELECT portfolio AS symbol, trade_date,
           last_value(worth IGNORE NULLS) OVER (PARTITION BY portfolio ORDER BY trade_date) AS worth
    FROM levels
), legs AS (
    SELECT *, worth / lag(worth) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS ret
    FROM filled
)
SELECT * EXCLUDE (market)
FROM (SELECT DISTINCT trade_date FROM price_panel ORDER BY trade_date OFFSET 1)
LEFT JOIN @size_and_value_spreads USING (trade_date)
