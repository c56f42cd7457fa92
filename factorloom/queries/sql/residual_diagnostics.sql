-- uses: regression_residuals
WITH measured AS (
    SELECT kind, symbol, residual AS e,
           lag(residual) OVER (series ORDER BY trade_date) AS previous,
           sqrt(sum(residual * residual) OVER series / (count(*) OVER series - 4)) AS s
    FROM regression_residuals
    WHERE residual IS NOT NULL
    WINDOW series AS (PARTITION BY kind, symbol)
)
SELECT kind, symbol,
       if(s < 1e-12, 0, s * sqrt(252)) AS specific_volatility,
       if(s < 1e-12, NULL, sum((e - previous) ** 2) / sum(e * e)) AS durbin_watson,
       if(s < 1e-12, NULL, avg(e ** 3) / avg(e * e) ** 1.5) AS residual_skew,
       if(s < 1e-12, 0, count(*) FILTER (abs(e) > 3 * s)) AS n_extreme
FROM measured
GROUP BY kind, symbol, s
HAVING count(*) > 4
