-- uses: fit_per_stock_sample
SELECT * FROM fit_per_stock_sample
