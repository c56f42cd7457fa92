-- uses: usable_candles
WITH runs AS (
    SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id DESC) AS age
    FROM refresh_runs
    WHERE finished_at IS NOT NULL
    QUALIFY count(*) OVER () >= 2
), closes AS MATERIALIZED (
    SELECT age, symbol, trade_date, close_price
    FROM usable_candles JOIN runs USING (snapshot_id)
    QUALIFY row_number() OVER (
        PARTITION BY age, symbol, trade_date
        ORDER BY request_id DESC, instant DESC, close_price DESC) = 1
)
SELECT symbol,
       count(*) FILTER (earlier IS NULL) AS n_added,
       count(*) FILTER (later IS NULL) AS n_removed,
       count(earlier + later) AS n_common,
       count(*) FILTER (earlier <> later) AS n_revised,
       max(abs(later / earlier - 1)) AS max_change,
       median(later / earlier) AS median_ratio
FROM (SELECT symbol, trade_date, close_price AS later FROM closes WHERE age = 1)
FULL JOIN (SELECT symbol, trade_date, close_price AS earlier FROM closes WHERE age = 2)
    USING (symbol, trade_date)
GROUP BY symbol
