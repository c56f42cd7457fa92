-- Each price request once, with its status, cleaned ticker and body.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM (SELECT DISTINCT * FROM price_payloads)
), read AS (
    SELECT *, json_extract(body, '$.empty')::VARCHAR AS is_empty,
           CASE WHEN json_type(body, '$.candles') = 'ARRAY'
                THEN json_array_length(body, '$.candles') END AS n_candles
    FROM parsed
)
SELECT request_id, snapshot_id, symbol, fetched_at, body,
       replace(upper(trim(symbol, ' ')), '/', '.') AS ticker,
       CASE WHEN payload IS NULL THEN 'no_response'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN is_empty = 'false' AND n_candles > 0 THEN 'ok'
            WHEN is_empty = 'true' OR n_candles = 0 THEN 'empty'
            ELSE 'unknown' END AS status
FROM read
