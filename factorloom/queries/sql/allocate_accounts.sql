-- uses: score_model_results, stock_details
WITH accounts AS (
    SELECT account_id, coalesce(amount, 10000) AS money, coalesce(n_stocks, 10) AS n, sector AS wish
    FROM investor_accounts
    WHERE isfinite(money) AND money > 0 AND n > 0
)
SELECT account_id,
       row_number() OVER (
           PARTITION BY account_id ORDER BY objective NULLS LAST, symbol)::INT AS pick_no,
       symbol, round_even(money / n / current_price, 0)::BIGINT AS shares, current_price,
       shares * current_price AS subtotal
FROM score_model_results JOIN stock_details USING (kind, symbol)
JOIN accounts ON wish IS NULL OR wish = sector
QUALIFY pick_no <= n
