-- uses: judged_fundamentals, judged_prices
SELECT 'fundamentals' AS feed, request_id, snapshot_id, symbol, fetched_at, status
FROM judged_fundamentals
UNION ALL
SELECT 'prices', request_id, snapshot_id, symbol, fetched_at, status
FROM judged_prices
