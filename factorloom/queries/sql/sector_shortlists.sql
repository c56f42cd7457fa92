-- uses: score_model_results, stock_details
SELECT sector,
       row_number() OVER (
           PARTITION BY sector ORDER BY objective NULLS LAST, symbol)::INT AS pick_no,
       symbol, objective, alpha, rsquared
FROM score_model_results JOIN stock_details USING (kind, symbol)
QUALIFY pick_no <= 10
