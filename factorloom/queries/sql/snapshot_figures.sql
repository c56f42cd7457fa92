WITH cleaned AS (
    SELECT * REPLACE (replace(upper(trim(symbol, ' ')), '/', '.') AS symbol)
    FROM stored_fundamentals
)
SELECT as_of, symbol,
       if(isfinite(market_cap), market_cap, NULL) AS market_cap,
       if(isfinite(book_value_per_share), book_value_per_share, NULL) AS book_value_per_share,
       if(isfinite(shares_outstanding), shares_outstanding, NULL) AS shares_outstanding
FROM cleaned
QUALIFY record_id = max(record_id) OVER (PARTITION BY as_of, symbol)
