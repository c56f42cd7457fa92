SELECT account_id, replace(upper(trim(symbol, ' ')), '/', '.') AS symbol,
       sum(shares)::BIGINT AS held
FROM (SELECT DISTINCT * FROM account_holdings)
WHERE shares > 0 AND trim(symbol, ' ') <> ''
GROUP BY 1, 2
