-- uses: universe_scan
SELECT sector, count(*) AS n_symbols FROM universe_scan GROUP BY sector
