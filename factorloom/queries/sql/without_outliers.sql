-- Reads fits (cohort, alpha, rsquared, ...) and scores each cohort on its own.
SELECT *,
       round_even(100 * (abs(alpha - avg(alpha) OVER peers)
                         / nullif(stddev_samp(alpha) OVER peers, 0)), 0) / 100 AS std_from_mean,
       0.0008 * (rsquared - max(rsquared) OVER peers) ** 2
       + 0.9992 * (alpha - max(alpha) OVER peers) ** 2 AS objective
FROM fits
WINDOW peers AS (PARTITION BY cohort)
QUALIFY (std_from_mean >= 6) IS NOT TRUE
