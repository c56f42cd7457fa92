-- uses: score_model_results, coefficient_significance, stock_details
WITH stocks AS (
    SELECT symbol, sector, alpha, std_error, avg(alpha) OVER in_sector AS sector_alpha,
           greatest(var_samp(alpha) OVER in_sector - avg(std_error ** 2) OVER in_sector, 0) AS v
    FROM score_model_results JOIN coefficient_significance USING (kind, symbol)
    JOIN stock_details USING (kind, symbol)
    WHERE term = 'alpha' AND std_error >= 1e-12
    WINDOW in_sector AS (PARTITION BY sector)
)
SELECT symbol, sector, alpha, sector_alpha, v / (v + std_error ** 2) AS reliability,
       sector_alpha + reliability * (alpha - sector_alpha) AS shrunk_alpha
FROM stocks
