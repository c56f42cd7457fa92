-- uses: latest_figures
WITH figures AS (
    SELECT 0 AS as_of, symbol, market_cap, book_value_per_share, shares_outstanding
    FROM latest_figures
)
SELECT symbol, market_cap, shares_outstanding, book_to_market, size_bucket, value_bucket, portfolio
FROM @size_and_value_buckets
