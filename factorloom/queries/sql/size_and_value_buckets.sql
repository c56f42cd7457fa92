-- Reads figures (as_of, symbol, market_cap, book_value_per_share, shares_outstanding).
WITH eligible AS (
    SELECT *, book_value_per_share * shares_outstanding / market_cap AS book_to_market
    FROM figures
    WHERE market_cap > 0.0001 AND abs(book_to_market) > 0.00001
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY as_of) // 10 AS p,
           row_number() OVER (PARTITION BY as_of ORDER BY market_cap, symbol) AS by_size,
           row_number() OVER (PARTITION BY as_of ORDER BY book_to_market, symbol) AS by_value
    FROM eligible
)
SELECT *,
       CASE WHEN by_size <= p THEN 'small' WHEN by_size > 9 * p THEN 'big'
            ELSE 'middle' END AS size_bucket,
       CASE WHEN by_value <= 3 * p THEN 'growth' WHEN by_value <= 7 * p THEN 'neutral'
            ELSE 'value' END AS value_bucket,
       CASE WHEN size_bucket <> 'middle' THEN size_bucket[1] || value_bucket[1] END AS portfolio
FROM ranked
