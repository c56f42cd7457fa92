-- uses: universe_scan, latest_figures, missing_data_screen, six_portfolios
WITH symbols AS (
    SELECT symbol FROM universe_scan
    UNION SELECT symbol FROM latest_figures
    UNION SELECT symbol FROM missing_data_screen
)
SELECT symbol, u.sector AS listed_sector, m.sector AS stored_sector,
       u.symbol IS NOT NULL AS in_universe,
       f.symbol IS NOT NULL AS has_fundamentals,
       p.symbol IS NOT NULL AS eligible,
       m.symbol IS NOT NULL AS has_prices,
       m.kept IS TRUE AS passes_screen,
       p.portfolio
FROM symbols
LEFT JOIN universe_scan AS u USING (symbol)
LEFT JOIN latest_figures AS f USING (symbol)
LEFT JOIN missing_data_screen AS m USING (symbol)
LEFT JOIN six_portfolios AS p USING (symbol)
