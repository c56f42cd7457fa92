-- Reads legs (trade_date, symbol, ret), where symbol names a portfolio or the market.
SELECT trade_date,
       max(ret) FILTER (symbol = 'market') AS market,
       max(ret) FILTER (symbol = 'sg') AS sg,
       max(ret) FILTER (symbol = 'sn') AS sn,
       max(ret) FILTER (symbol = 'sv') AS sv,
       max(ret) FILTER (symbol = 'bg') AS bg,
       max(ret) FILTER (symbol = 'bn') AS bn,
       max(ret) FILTER (symbol = 'bv') AS bv,
       (sg + sn + sv) / 3 - (bg + bn + bv) / 3 AS smb,
       (sv + bv) / 2 - (sg + bg) / 2 AS hml
FROM legs
GROUP BY trade_date
