-- The regression sample with the filled risk-free return and each date's number from 1.
-- uses: panel_returns, daily_factors
WITH days AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS i FROM daily_factors
), known AS MATERIALIZED (
    SELECT kind, symbol, trade_date, ret AS x FROM panel_returns
    UNION ALL
    SELECT 'factor', unnest(['rf', 'mkt_rf', 'smb', 'hml']), trade_date,
           unnest([rf, mkt_rf, smb, hml])
    FROM daily_factors
), bracketed AS (
    SELECT *,
           last_value(x IGNORE NULLS) OVER behind AS x0,
           max(if(x IS NULL, NULL, i)) OVER behind AS i0,
           last_value(x IGNORE NULLS) OVER ahead AS x1,
           min(if(x IS NULL, NULL, i)) OVER ahead AS i1
    FROM (SELECT * FROM days, (SELECT DISTINCT kind, symbol FROM known))
    LEFT JOIN known USING (kind, symbol, trade_date)
    WINDOW behind AS (PARTITION BY kind, symbol ORDER BY i),
           ahead AS (PARTITION BY kind, symbol ORDER BY i DESC)
), complete AS MATERIALIZED (
    SELECT kind, symbol, trade_date,
           coalesce(x, x0 + (x1 - x0) * (i - i0) / (i1 - i0), x0) AS ret
    FROM bracketed
    QUALIFY bool_and(i0 IS NOT NULL) OVER (PARTITION BY trade_date)
), factors AS (
    SELECT trade_date,
           row_number() OVER (ORDER BY trade_date) AS date_no, count(*) OVER () AS n_dates,
           max(ret) FILTER (symbol = 'rf') AS rf, max(ret) FILTER (symbol = 'mkt_rf') AS mkt_rf,
           max(ret) FILTER (symbol = 'smb') AS smb, max(ret) FILTER (symbol = 'hml') AS hml
    FROM complete
    WHERE kind = 'factor'
    GROUP BY trade_date
)
SELECT * FROM complete JOIN factors USING (trade_date) WHERE kind IN ('stock', 'index')
