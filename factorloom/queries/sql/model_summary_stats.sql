-- uses: fit_factor_model
SELECT count(*) AS n_series, avg(alpha) AS mean_alpha, stddev_samp(alpha) AS std_alpha,
       max(rsquared) AS max_fit, max(alpha) AS max_alpha
FROM fit_factor_model
