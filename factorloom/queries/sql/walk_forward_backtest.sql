-- uses: daily_closes, monthly_candidates
WITH picks AS (
    SELECT month_start, symbol, alpha,
           row_number() OVER (
               PARTITION BY month_start ORDER BY objective NULLS LAST, symbol) AS pick_no
    FROM monthly_candidates
    QUALIFY pick_no <= 10
), held AS (
    SELECT month_start, pick_no::INT AS pick_no, symbol, alpha,
           arg_max(close_price, trade_date) FILTER (trade_date <= last_day(month_start))
           / arg_max(close_price, trade_date) FILTER (trade_date < month_start) - 1 AS held_return
    FROM picks JOIN daily_closes USING (symbol)
    GROUP BY 1, 2, 3, 4
)
SELECT *, avg(held_return) OVER (PARTITION BY month_start) AS month_return FROM held
