-- uses: daily_closes
WITH peaks AS (
    SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak
    FROM daily_closes
), falls AS (
    SELECT *, 1 - close_price / peak AS fall,
           max(1 - close_price / peak) OVER (PARTITION BY symbol) AS max_drawdown,
           min(trade_date) OVER (PARTITION BY symbol, peak) AS reached
    FROM peaks
)
SELECT symbol,
       arg_max(close_price, trade_date) / arg_min(close_price, trade_date) - 1 AS total_return,
       max_drawdown,
       min(reached) FILTER (max_drawdown > 0 AND fall >= max_drawdown - 1e-12) AS peak_date,
       min(trade_date) FILTER (max_drawdown > 0 AND fall >= max_drawdown - 1e-12) AS trough_date
FROM falls
GROUP BY symbol, max_drawdown
