-- uses: sector_grid
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
           - row_number() OVER (
               PARTITION BY symbol, close_price IS NULL ORDER BY trade_date) AS run,
           min(trade_date) FILTER (close_price IS NOT NULL) OVER (PARTITION BY symbol) AS listed,
           max(trade_date) FILTER (close_price IS NOT NULL) OVER (PARTITION BY symbol) AS delisted
    FROM sector_grid
)
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, sector,
       count(*) AS n_dates,
       CASE WHEN first_date < listed THEN 'leading'
            WHEN first_date > delisted THEN 'trailing'
            ELSE 'interior' END AS place
FROM numbered
WHERE close_price IS NULL
GROUP BY symbol, sector, run, listed, delisted
