-- uses: snapshot_figures
WITH numbered AS (
    SELECT *, row_number() OVER in_time AS n, count(*) OVER (PARTITION BY symbol) AS total
    FROM snapshot_figures
    WINDOW in_time AS (PARTITION BY symbol ORDER BY as_of)
    QUALIFY n = 1
         OR book_value_per_share IS DISTINCT FROM lag(book_value_per_share) OVER in_time
         OR shares_outstanding IS DISTINCT FROM lag(shares_outstanding) OVER in_time
)
SELECT symbol, as_of AS valid_from, lead(as_of) OVER versions AS valid_to,
       book_value_per_share, shares_outstanding,
       coalesce(lead(n) OVER versions, total + 1) - n AS n_snapshots
FROM numbered
WINDOW versions AS (PARTITION BY symbol ORDER BY as_of)
