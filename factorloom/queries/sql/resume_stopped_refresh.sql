-- uses: universe_scan, payload_validation
WITH due AS (
    SELECT snapshot_id, unnest(['fundamentals', 'prices']) AS feed, symbol, sector
    FROM refresh_runs, universe_scan
    WHERE finished_at IS NULL
), made AS (
    SELECT * REPLACE (replace(upper(trim(symbol, ' ')), '/', '.') AS symbol) FROM payload_validation
)
SELECT snapshot_id, feed, symbol, sector, count(request_id) AS attempts,
       coalesce(arg_max(status, request_id), 'not_requested') AS last_status
FROM due LEFT JOIN made USING (snapshot_id, feed, symbol)
GROUP BY ALL
HAVING count(*) FILTER (status = 'ok') = 0
