-- The fundamentals table that each finished run gives.
-- uses: judged_fundamentals, universe_scan
SELECT snapshot_id, ticker AS symbol, market_cap, book_value_per_share, shares_outstanding,
       equity, book_to_market
FROM judged_fundamentals JOIN refresh_runs USING (snapshot_id)
WHERE status = 'ok' AND finished_at IS NOT NULL AND ticker IN (SELECT symbol FROM universe_scan)
QUALIFY request_id = max(request_id) OVER (PARTITION BY snapshot_id, ticker)
