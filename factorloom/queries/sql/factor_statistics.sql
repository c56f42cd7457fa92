-- uses: regression_sample
WITH series AS (
    SELECT trade_date, unnest(['mkt_rf', 'smb', 'hml']) AS name, unnest([mkt_rf, smb, hml]) AS x
    FROM (SELECT DISTINCT trade_date, mkt_rf, smb, hml FROM regression_sample)
), pairs AS (
    SELECT a.name AS factor_a, b.name AS factor_b, a.x AS a, b.x AS b
    FROM series AS a JOIN series AS b USING (trade_date)
), names AS (
    SELECT * FROM unnest(['mkt_rf', 'smb', 'hml']) AS a (factor_a),
                  unnest(['mkt_rf', 'smb', 'hml']) AS b (factor_b)
)
SELECT factor_a, factor_b, count(a) AS n_dates, 252 * avg(a) AS annual_mean_a,
       252 * covar_samp(a, b) AS annual_covariance,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM names LEFT JOIN pairs USING (factor_a, factor_b)
GROUP BY factor_a, factor_b
