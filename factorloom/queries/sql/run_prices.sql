-- The price table that each finished run gives.
-- uses: judged_prices, usable_candles, universe_scan
WITH last_requests AS (
    SELECT max(request_id) AS request_id
    FROM judged_prices JOIN refresh_runs USING (snapshot_id)
    WHERE status = 'ok' AND finished_at IS NOT NULL
    GROUP BY snapshot_id, ticker
), closes AS MATERIALIZED (
    SELECT snapshot_id, sector, symbol, trade_date, close_price
    FROM usable_candles JOIN last_requests USING (request_id) JOIN universe_scan USING (symbol)
    QUALIFY row_number() OVER (
        PARTITION BY request_id, trade_date ORDER BY instant DESC, close_price DESC) = 1
)
SELECT snapshot_id, sector, symbol, trade_date, close_price
FROM (SELECT DISTINCT snapshot_id, sector, symbol FROM closes)
JOIN (SELECT DISTINCT snapshot_id, sector, trade_date FROM closes) USING (snapshot_id, sector)
LEFT JOIN closes USING (snapshot_id, sector, symbol, trade_date)
QUALIFY count_if(close_price IS NULL) OVER (PARTITION BY snapshot_id, symbol) <= 10
