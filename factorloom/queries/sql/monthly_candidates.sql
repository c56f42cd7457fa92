-- uses: daily_closes, close_returns, daily_factors, rebalanced_factors
WITH months AS (
    SELECT DISTINCT date_trunc('month', trade_date)::DATE AS month_start
    FROM daily_closes ORDER BY 1 OFFSET 6
), observations (g, y, x1, x2, x3) AS (
    SELECT struct_pack(month_start, symbol), ret, mkt_rf, r.smb, r.hml
    FROM close_returns JOIN daily_factors USING (trade_date)
    JOIN rebalanced_factors AS r USING (trade_date)
    JOIN months ON trade_date >= month_start - INTERVAL 6 MONTH AND trade_date < month_start
    WHERE symbol NOT IN ('QQQ', 'ONEQ', 'DIA')
), fits AS (
    SELECT g.month_start AS cohort, g.symbol, alpha, rsquared FROM @least_squares WHERE n_obs >= 100
)
SELECT cohort AS month_start, symbol, alpha, objective FROM @without_outliers
