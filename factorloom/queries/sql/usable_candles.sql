-- uses: judged_prices
WITH candles AS (
    SELECT ticker, snapshot_id, request_id, unnest(json_extract(body, '$.candles[*]')) AS candle
    FROM judged_prices
    WHERE status = 'ok'
), typed AS (
    SELECT ticker AS symbol, snapshot_id, request_id,
           try_cast(candle ->> 'datetime' AS BIGINT) AS instant,
           try_cast(candle ->> 'close' AS DOUBLE) AS close_price
    FROM candles
    WHERE json_type(candle, '$.datetime') IN ('BIGINT', 'UBIGINT')
      AND json_type(candle, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
SELECT *, timezone('America/New_York', timezone('UTC', epoch_ms(instant)))::DATE AS trade_date
FROM typed
WHERE close_price > 0
