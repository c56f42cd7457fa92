-- uses: missing_data_screen, sector_grid
WITH names AS (
    SELECT sector,
           lower(CASE WHEN symbol IN ('ALL', 'ASC', 'ELSE', 'FOR', 'ON')
                      THEN '_' || symbol || '_' ELSE symbol END) AS column_name,
           min(symbol) AS symbol
    FROM missing_data_screen
    WHERE kept
    GROUP BY 1, 2
), sheets AS (
    SELECT *, ceil(row_number() OVER (PARTITION BY sector ORDER BY column_name) / 1000) AS sheet_no
    FROM names
)
SELECT sector, sheet_no::INT AS sheet_no, column_name, trade_date, close_price
FROM sheets JOIN sector_grid USING (sector, symbol)
