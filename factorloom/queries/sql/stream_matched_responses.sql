-- uses: judged_fundamentals, judged_prices
SELECT f.request_id AS fundamentals_request_id, f.snapshot_id, f.symbol,
       p.request_id AS price_request_id, p.fetched_at AS price_fetched_at
FROM judged_fundamentals AS f LEFT JOIN judged_prices AS p
    ON p.status = 'ok' AND p.snapshot_id = f.snapshot_id AND p.symbol = f.symbol
    AND p.fetched_at BETWEEN f.fetched_at AND f.fetched_at + INTERVAL 6 HOUR
WHERE f.status = 'ok'
QUALIFY row_number() OVER (PARTITION BY f.request_id ORDER BY p.fetched_at, p.request_id) = 1
