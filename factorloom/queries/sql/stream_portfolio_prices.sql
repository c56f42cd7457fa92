-- uses: screened_closes, six_portfolios
WITH closes AS (
    SELECT *, count(DISTINCT symbol) OVER (PARTITION BY portfolio) AS n_members
    FROM screened_closes JOIN six_portfolios USING (symbol)
    WHERE portfolio IS NOT NULL
)
SELECT portfolio, trade_date, n_members, count(*) AS n_quoted,
       CASE WHEN count(*) = n_members THEN sum(close_price) END AS portfolio_price
FROM closes
GROUP BY portfolio, trade_date, n_members
