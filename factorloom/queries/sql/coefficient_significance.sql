-- A diagonal entry of the inverse of X'X is one over the squared length of what is left of that
-- column of X once the three others are projected out of it.
-- uses: regression_sample, regression_residuals, fit_factor_model
WITH design AS (
    SELECT unnest(['alpha', 'beta_market', 'beta_smb', 'beta_hml']) AS term,
           unnest([1, mkt_rf, smb, hml]) AS x, unnest([mkt_rf, smb, hml, 1]) AS a,
           unnest([smb, hml, 1, mkt_rf]) AS b, unnest([hml, 1, mkt_rf, smb]) AS c
    FROM (SELECT DISTINCT trade_date, mkt_rf, smb, hml FROM regression_sample)
), without_a AS (
    SELECT term,
           x - a * sum(a * x) OVER of_a / sum(a * a) OVER of_a AS x,
           b - a * sum(a * b) OVER of_a / sum(a * a) OVER of_a AS b,
           c - a * sum(a * c) OVER of_a / sum(a * a) OVER of_a AS c
    FROM design WINDOW of_a AS (PARTITION BY term)
), without_b AS (
    SELECT term,
           x - b * sum(b * x) OVER of_b / sum(b * b) OVER of_b AS x,
           c - b * sum(b * c) OVER of_b / sum(b * b) OVER of_b AS c
    FROM without_a WINDOW of_b AS (PARTITION BY term)
), scales AS (
    SELECT term, 1 / (sum(x * x) - sum(c * x) ** 2 / sum(c * c)) AS scale
    FROM without_b
    GROUP BY term
), noise AS (
    SELECT kind, symbol, sum(residual * residual) / nullif(count(*) - 4, 0) AS s2
    FROM regression_residuals
    GROUP BY kind, symbol
)
SELECT kind, symbol, term,
       CASE term WHEN 'alpha' THEN alpha WHEN 'beta_market' THEN beta_market
                 WHEN 'beta_smb' THEN beta_smb ELSE beta_hml END AS estimate,
       sqrt(s2 * scale) AS std_error,
       CASE WHEN std_error >= 1e-12 THEN estimate / std_error END AS t_value
FROM fit_factor_model JOIN noise USING (kind, symbol), scales
