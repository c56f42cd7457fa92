-- uses: usable_candles
SELECT symbol, trade_date, close_price, snapshot_id
FROM usable_candles
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY snapshot_id DESC, request_id DESC, instant DESC, close_price DESC) = 1
