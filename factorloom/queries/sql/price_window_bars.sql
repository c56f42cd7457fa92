-- uses: daily_closes
SELECT frequency, symbol, date_trunc(unit, trade_date)::DATE AS bar_start,
       max(trade_date) AS last_date, arg_max(close_price, trade_date) AS close_price,
       count(*) AS n_closes
FROM daily_closes,
     (VALUES ('daily', 'day', 1), ('weekly', 'week', 6), ('monthly', 'month', 12))
         AS requests (frequency, unit, n_months)
WHERE trade_date > (SELECT max(trade_date) FROM daily_closes) - to_months(n_months)
GROUP BY ALL
