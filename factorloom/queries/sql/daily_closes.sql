-- uses: usable_records
SELECT symbol, trade_date,
       first_value(sector) OVER (PARTITION BY symbol ORDER BY recorded_at DESC, sector) AS sector,
       close_price
FROM usable_records
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY recorded_at DESC, close_price DESC) = 1
