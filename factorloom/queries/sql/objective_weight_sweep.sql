-- uses: score_model_results, fit_factor_model
WITH rescored AS (
    SELECT fit_weight_bp, kind, symbol,
           fit_weight_bp / 10000 * (rsquared - max_fit) ** 2
           + (1 - fit_weight_bp / 10000) * (alpha - max_alpha) ** 2 AS objective
    FROM score_model_results,
         unnest([0, 2, 8, 32, 128, 1000, 10000]) AS weights (fit_weight_bp),
         (SELECT max(rsquared) AS max_fit, max(alpha) AS max_alpha FROM fit_factor_model)
), picks AS (
    SELECT fit_weight_bp,
           row_number() OVER (
               PARTITION BY fit_weight_bp ORDER BY objective NULLS LAST, symbol, kind
           )::INT AS pick_no,
           kind, symbol, objective
    FROM rescored
    QUALIFY pick_no <= 10
)
SELECT *, bool_or(fit_weight_bp = 8) OVER (PARTITION BY kind, symbol) AS in_default FROM picks
