-- The wide sheets of the listed sectors, read back by their column names.
-- uses: sector_grid, missing_data_screen, universe_scan
SELECT lower(sector) AS sector, upper(symbol) AS symbol, trade_date, close_price
FROM sector_grid
WHERE symbol IN (SELECT symbol FROM missing_data_screen WHERE kept)
  AND lower(sector) IN (SELECT lower(sector) FROM universe_scan)
