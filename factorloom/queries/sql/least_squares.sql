-- Reads observations (g, y, x1, x2, x3) and fits y for each group g by Gaussian elimination.
WITH moments AS (
    SELECT g, count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3,
           var_pop(x1) AS c11, var_pop(x2) AS c22, var_pop(x3) AS c33, var_pop(y) AS cyy,
           covar_pop(x1, x2) AS c12, covar_pop(x1, x3) AS c13, covar_pop(x2, x3) AS c23,
           covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y, covar_pop(x3, y) AS c3y,
           min(y) = max(y) AS flat,
           min(x1) < max(x1) AND min(x2) < max(x2) AND min(x3) < max(x3) AS all_vary
    FROM observations
    WHERE y + x1 + x2 + x3 IS NOT NULL
    GROUP BY g
), without_x1 AS (
    SELECT *, c22 - c12 * c12 / c11 AS d22, c23 - c12 * c13 / c11 AS d23,
           c33 - c13 * c13 / c11 AS d33, c2y - c12 * c1y / c11 AS d2y, c3y - c13 * c1y / c11 AS d3y
    FROM moments
), solved AS (
    SELECT *, d33 - d23 * d23 / d22 AS e33,
           if(flat, 0, (d3y - d23 * d2y / d22) / e33) AS b3,
           if(flat, 0, (d2y - d23 * b3) / d22) AS b2,
           if(flat, 0, (c1y - c12 * b2 - c13 * b3) / c11) AS b1
    FROM without_x1
    WHERE n >= 4 AND all_vary AND d22 * e33 > 1e-12 * c22 * c33
)
SELECT g, my - b1 * m1 - b2 * m2 - b3 * m3 AS alpha,
       b1 AS beta_market, b2 AS beta_smb, b3 AS beta_hml,
       if(flat, NULL, (b1 * c1y + b2 * c2y + b3 * c3y) / cyy) AS rsquared, n_obs
FROM (SELECT g, count(y + x1 + x2 + x3) AS n_obs FROM observations GROUP BY g)
LEFT JOIN solved USING (g)
