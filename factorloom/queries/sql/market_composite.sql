WITH levels AS (
    SELECT symbol, trade_date, if(isfinite(close_price) AND close_price > 0, close_price, NULL) AS x
    FROM index_prices
    WHERE symbol IN ('^NDX', '^NYA', '^XMI')
      AND trade_date >= DATE '2021-01-07' AND trade_date < DATE '2022-01-07'
)
SELECT trade_date,
       max(x) FILTER (symbol = '^NDX') AS ndx,
       max(x) FILTER (symbol = '^NYA') AS nya,
       max(x) FILTER (symbol = '^XMI') AS xmi,
       ndx + nya + xmi AS market
FROM levels
GROUP BY trade_date
