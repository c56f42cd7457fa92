-- uses: payload_validation
WITH windows AS (
    SELECT feed, status, epoch_us(fetched_at) // 600000000 - unnest([0, 1, 2]) AS slot
    FROM payload_validation
)
SELECT feed, to_timestamp(slot * 600) AS window_start, count(*) AS n_responses,
       count(*) FILTER (status <> 'ok') AS n_failed, n_failed / n_responses AS failure_rate
FROM windows
GROUP BY feed, slot
