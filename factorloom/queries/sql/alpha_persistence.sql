-- uses: filled_sample
WITH observations (g, y, x1, x2, x3) AS (
    SELECT {'symbol': symbol, 'early': date_no <= n_dates // 2}, ret, mkt_rf, smb, hml
    FROM filled_sample
    WHERE kind = 'stock' AND symbol NOT IN ('QQQ', 'ONEQ', 'DIA')
), halves AS (
    SELECT g.symbol, max(alpha) FILTER (g.early) AS a1, max(alpha) FILTER (NOT g.early) AS a2
    FROM @least_squares
    GROUP BY 1
    HAVING count(alpha) = 2
), ranked AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY a1, symbol) - 1) // count(*) OVER () + 1 AS decile
    FROM halves
)
SELECT decile::INT AS decile, count(*) AS n_stocks, avg(a1) AS mean_alpha_first,
       avg(a2) AS mean_alpha_second, count(*) FILTER (a2 > 1e-12) AS n_positive_second
FROM ranked
GROUP BY 1
