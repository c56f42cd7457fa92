-- uses: judged_fundamentals
SELECT ticker AS symbol, snapshot_id, market_cap, book_value_per_share, shares_outstanding,
       book_to_market
FROM judged_fundamentals
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY snapshot_id DESC, request_id DESC) = 1
