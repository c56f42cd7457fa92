-- uses: fit_excess_return_model, volatility_screen, stock_details
-- with: risk_free_rates = percent_rates
WITH fits AS (
    SELECT 0 AS cohort, *
    FROM fit_excess_return_model JOIN volatility_screen USING (symbol)
    WHERE kind = 'stock' AND passes
), rescored AS (
    SELECT * REPLACE (0.0008 * (rsquared - max(rsquared) OVER ()) ** 2
                      + 0.9992 * (alpha - max(alpha) OVER ()) ** 2 AS objective)
    FROM @without_outliers
), picks AS (
    SELECT row_number() OVER (ORDER BY objective NULLS LAST, symbol)::INT AS pick_no,
           symbol, volatility, floor(1000 / current_price)::BIGINT AS shares, current_price,
           shares * current_price AS subtotal, rsquared, alpha
    FROM rescored JOIN stock_details USING (kind, symbol)
    QUALIFY pick_no <= 10
)
SELECT *, round_even(100 * sum(subtotal) OVER (), 0) / 100 AS total_cost FROM picks
