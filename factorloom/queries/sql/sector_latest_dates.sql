-- uses: daily_closes
WITH dated AS (
    SELECT *, max(trade_date) OVER (PARTITION BY sector) AS latest_date FROM daily_closes
)
SELECT sector, count(DISTINCT symbol) AS n_symbols, latest_date,
       n_symbols - count(*) FILTER (trade_date = latest_date) AS n_stale,
       epoch_ms(timezone('America/New_York', latest_date::TIMESTAMP)) AS latest_epoch_ms
FROM dated
GROUP BY sector, latest_date
