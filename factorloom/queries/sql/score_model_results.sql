-- uses: fit_factor_model
WITH fits AS (SELECT 0 AS cohort, * FROM fit_factor_model)
SELECT * EXCLUDE (cohort, n_obs) FROM @without_outliers
