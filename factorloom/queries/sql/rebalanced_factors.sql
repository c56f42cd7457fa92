-- uses: close_returns, point_in_time_portfolios
WITH days AS (
    SELECT trade_date, max(as_of) AS as_of
    FROM (SELECT DISTINCT trade_date FROM close_returns WHERE ret IS NOT NULL)
    JOIN (SELECT DISTINCT as_of FROM point_in_time_portfolios) ON as_of < trade_date
    GROUP BY trade_date
), legs AS MATERIALIZED (
    SELECT trade_date, portfolio AS symbol, sum(ret * market_cap) / sum(market_cap) AS ret,
           count(*) AS n
    FROM close_returns JOIN days USING (trade_date)
    JOIN point_in_time_portfolios USING (as_of, symbol)
    WHERE ret IS NOT NULL AND portfolio IS NOT NULL
    GROUP BY trade_date, portfolio
)
SELECT trade_date, as_of, coalesce(n, 0)::BIGINT AS n_stocks, smb, hml
FROM days
LEFT JOIN @size_and_value_spreads USING (trade_date)
LEFT JOIN (SELECT trade_date, sum(n) AS n FROM legs GROUP BY trade_date) USING (trade_date)
