-- uses: snapshot_figures
WITH figures AS (SELECT * FROM snapshot_figures)
SELECT as_of, symbol, market_cap, book_to_market, size_bucket, value_bucket, portfolio
FROM @size_and_value_buckets
