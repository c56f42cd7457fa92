-- uses: run_prices
SELECT * EXCLUDE (snapshot_id)
FROM run_prices
WHERE snapshot_id = (SELECT max(snapshot_id) FROM refresh_runs WHERE finished_at IS NOT NULL)
