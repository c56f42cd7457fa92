-- uses: fundamentals_change_history, regression_sample
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY trade_date) AS number
    FROM regression_sample WHERE kind = 'stock'
), changes AS (
    SELECT symbol, valid_from AS event_date,
           book_value_per_share
           - lag(book_value_per_share) OVER (PARTITION BY symbol ORDER BY valid_from) AS book_change
    FROM fundamentals_change_history
    QUALIFY book_change != 0
), anchored AS (
    SELECT symbol, event_date, book_change, min(number) AS day_zero
    FROM changes JOIN numbered USING (symbol) WHERE trade_date >= event_date
    GROUP BY ALL
), days AS (
    SELECT struct_pack(symbol, event_date) AS g, book_change, number - day_zero AS day,
           ret, mkt_rf, smb, hml
    FROM anchored JOIN numbered USING (symbol) WHERE day BETWEEN -65 AND 5
), observations (g, y, x1, x2, x3) AS (
    SELECT g, ret, mkt_rf, smb, hml FROM days WHERE day < -5
), judged AS (
    SELECT *, ret - alpha - beta_market * mkt_rf - beta_smb * smb - beta_hml * hml AS abnormal
    FROM days JOIN @least_squares USING (g)
), sums AS (
    SELECT g.symbol, g.event_date, book_change,
           sum(abnormal) FILTER (day BETWEEN -5 AND -1) AS abnormal_before,
           sum(abnormal) FILTER (day >= 0) AS abnormal_after,
           sqrt(sum(abnormal * abnormal) FILTER (day < -5) / 56) AS s
    FROM judged GROUP BY ALL HAVING count(abnormal) = 71
)
SELECT * EXCLUDE (s),
       if(s < 1e-12, NULL, (abnormal_before + abnormal_after) / (s * sqrt(11))) AS standardized
FROM sums
