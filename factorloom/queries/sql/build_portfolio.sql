-- uses: score_model_results, price_panel
WITH prices AS (
    SELECT kind, symbol, arg_max(close_price, trade_date) AS current_price
    FROM price_panel
    WHERE close_price IS NOT NULL
    GROUP BY kind, symbol
), picks AS (
    SELECT row_number() OVER (ORDER BY objective NULLS LAST, symbol, kind)::INT AS pick_no,
           kind, symbol, round_even(1000 / current_price, 0)::BIGINT AS shares, current_price,
           shares * current_price AS subtotal, rsquared, alpha
    FROM score_model_results JOIN prices USING (kind, symbol)
    QUALIFY pick_no <= 10
)
SELECT *, round_even(100 * sum(subtotal) OVER (), 0) / 100 AS total_cost FROM picks
