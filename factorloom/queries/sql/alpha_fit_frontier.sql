-- uses: score_model_results
SELECT kind, symbol, alpha, rsquared, objective
FROM score_model_results AS own
WHERE rsquared IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM score_model_results AS other
    WHERE other.alpha >= own.alpha AND other.rsquared >= own.rsquared
      AND (other.alpha > own.alpha OR other.rsquared > own.rsquared))
