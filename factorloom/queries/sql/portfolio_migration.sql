-- uses: point_in_time_portfolios
WITH labels AS MATERIALIZED (
    SELECT as_of, dense_rank() OVER (ORDER BY as_of) AS step, symbol,
           coalesce(portfolio, 'middle') AS label
    FROM point_in_time_portfolios
), moves AS (
    SELECT step, coalesce(origin, 'none') AS from_group, coalesce(target, 'none') AS to_group,
           count(*) AS n_stocks
    FROM (SELECT step + 1 AS step, symbol, label AS origin FROM labels)
    FULL JOIN (SELECT step, symbol, label AS target FROM labels) USING (step, symbol)
    GROUP BY ALL
)
SELECT as_of, from_group, to_group, n_stocks,
       n_stocks / sum(n_stocks) OVER (PARTITION BY as_of, from_group) AS fraction
FROM moves JOIN (SELECT DISTINCT step, as_of FROM labels) USING (step)
WHERE step > 1
