-- uses: panel_returns
SELECT kind, symbol, min(if(ret IS NULL, NULL, trade_date)) AS first_return,
       count(*) - count(ret) AS n_dates_lost
FROM panel_returns
GROUP BY kind, symbol
HAVING n_dates_lost > 0
