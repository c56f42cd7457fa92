-- uses: sector_grid
SELECT symbol, sector, count(*) AS calendar_dates, count(*) - count(close_price) AS missing_dates,
       missing_dates <= 10 AS kept
FROM sector_grid
GROUP BY symbol, sector
