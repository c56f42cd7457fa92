-- uses: daily_closes, point_in_time_portfolios
WITH month_ends AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
           arg_max(close_price, trade_date) AS price
    FROM daily_closes
    GROUP BY ALL
), monthly AS MATERIALIZED (
    SELECT b.symbol, b.month_start, b.price / a.price - 1 AS actual_return
    FROM month_ends AS a JOIN month_ends AS b
        ON a.symbol = b.symbol AND a.month_start + INTERVAL 1 MONTH = b.month_start
), lagged AS (
    SELECT symbol, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, actual_return AS f1
    FROM monthly
), in_force AS (
    SELECT month_start, max(as_of) AS as_of
    FROM (SELECT DISTINCT month_start FROM lagged)
    JOIN (SELECT DISTINCT as_of FROM point_in_time_portfolios) ON as_of < month_start
    GROUP BY month_start
), cases AS MATERIALIZED (
    SELECT month_start, symbol, actual_return, f1, ln(market_cap) AS f2,
           least(greatest(book_to_market, -5), 5) AS f3
    FROM lagged JOIN in_force USING (month_start)
    JOIN point_in_time_portfolios USING (as_of, symbol)
    LEFT JOIN monthly USING (symbol, month_start)
), observations (g, y, x1, x2, x3) AS (
    SELECT in_force.month_start, actual_return, f1, f2, f3
    FROM cases JOIN in_force ON cases.month_start < in_force.month_start
)
SELECT month_start, symbol,
       alpha + beta_market * f1 + beta_smb * f2 + beta_hml * f3 AS predicted_return, actual_return
FROM cases JOIN @least_squares ON g = month_start
WHERE alpha IS NOT NULL
